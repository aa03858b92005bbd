"""Reports that tell when an index or the search service needs attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vectorlane.functions.prompts import CARD_BASE_PROMPT, render
from vectorlane.sources.parquet import read_table


def card_prompt_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cards whose short prompt reads differently today than when their vector was built."""
    stored = read_table(spark, data_dir, "card_emb", ["uuid", "name"]).join(
        read_table(spark, data_dir, "card_emb_prompts", ["uuid", "base_prompt"]), "uuid"
    )
    cards = read_table(spark, data_dir, "cards", ["uuid", "name", "text"])
    today = cards.select(F.lower("uuid").alias("uuid"), render(CARD_BASE_PROMPT, cards).alias("current_prompt")).distinct()
    drifted = stored.join(today, "uuid").where("base_prompt <> current_prompt")
    return drifted.select("uuid", "name", F.col("base_prompt").alias("stored_prompt"), "current_prompt")


def search_latency_report(spark: SparkSession, data_dir: str, late_seconds: int = 60, share: int = 95) -> DataFrame:
    """Per target, how many requests arrived late and how long their prompts are.

    ``p95_chars`` is the smallest length that at least ``share`` per cent of the
    prompts don't exceed.  It comes from counts per length, so a target with most of
    the requests is no heavier than others.
    """
    arrivals = read_table(spark, data_dir, "prompt_arrivals", ["query_id", "arrived_at"]).groupBy("query_id").agg(F.min("arrived_at").alias("arrived_at"))
    requests = read_table(spark, data_dir, "search_prompts", ["query_id", "target", "prompt", "asked_at"]).dropDuplicates(["query_id"])
    timed = requests.join(arrivals, "query_id", "left").withColumn("chars", F.length("prompt"))
    late = F.col("arrived_at") > F.col("asked_at") + F.make_dt_interval(secs=F.lit(late_seconds))
    counts = timed.groupBy("target", "chars").agg(
        F.count("*").alias("requests"), F.count_if(late).alias("late"), F.count_if(F.col("arrived_at").isNull() | F.col("asked_at").isNull()).alias("untimed")
    )
    prompts = F.when(F.col("chars").isNotNull(), F.col("requests"))
    whole = Window.partitionBy("target")
    reached = F.sum(prompts).over(whole.orderBy(F.asc_nulls_last("chars")))
    placed = counts.withColumn("enough", 100 * reached >= share * F.sum(prompts).over(whole))
    return placed.groupBy("target").agg(
        F.sum("requests").alias("requests"),
        F.sum("late").alias("late"),
        F.sum("untimed").alias("untimed"),
        (F.sum(F.col("chars") * F.col("requests")) / F.sum(prompts)).cast("double").alias("mean_chars"),
        F.min(F.when(F.col("enough"), F.col("chars"))).alias("p95_chars"),
        F.max("chars").alias("max_chars"),
    )


# Reference SQL (DuckDB dialect) for both reports.
CARD_PROMPT_DRIFT_SQL = """
SELECT DISTINCT e.uuid, e.name, p.base_prompt AS stored_prompt, c.current_prompt
FROM card_emb e JOIN card_emb_prompts p ON p.uuid = e.uuid
JOIN (SELECT lower(uuid) AS uuid, '[' || coalesce(name, 'None') || '] ' || coalesce(text, 'None') AS current_prompt FROM cards) c ON c.uuid = e.uuid
WHERE p.base_prompt <> c.current_prompt
"""

SEARCH_LATENCY_REPORT_SQL = """
WITH timed AS (
    SELECT r.*, length(prompt) AS chars, (SELECT min(arrived_at) FROM prompt_arrivals a WHERE a.query_id = r.query_id) AS arrived_at
    FROM (SELECT DISTINCT query_id, target, prompt, asked_at FROM search_prompts) r)
SELECT target, count(*) AS requests, count(*) FILTER (WHERE arrived_at > asked_at + INTERVAL 60 SECOND) AS late,
    count(*) FILTER (WHERE arrived_at IS NULL OR asked_at IS NULL) AS untimed, avg(chars) AS mean_chars,
    min(chars) FILTER (WHERE place >= 0.95) AS p95_chars, max(chars) AS max_chars
FROM (SELECT *, CASE WHEN chars IS NOT NULL THEN cume_dist() OVER (PARTITION BY target, chars IS NULL ORDER BY chars) END AS place FROM timed)
GROUP BY target
"""
