"""Context for a chat model: the passages nearest to a question, up to a limited length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vectorlane.functions.embedding import default_embedder, embed_column, hashing_embedding_sql
from vectorlane.functions.vectors import l2_distance_sql
from vectorlane.operators.nearest_groups import nearest_groups
from vectorlane.plans.passages import PARAGRAPHS_SQL, paragraphs
from vectorlane.plans.search import distinct_requests, embed_prompt_texts
from vectorlane.session import materialize
from vectorlane.sources.parquet import read_table

#: Characters of passages that a context may hold; a longer nearest passage stands alone.
MAX_CHARS = 4000

#: Passages looked up for each prompt at first; prompts with room left get four times as many each time.
FIRST_LOOK = 32


def distinct_passages(passages: DataFrame) -> DataFrame:
    """Each passage text once, at its first place; ``place`` sorts by page id, then paragraph number."""
    first = F.min(F.struct("pageid", "paragraph")).alias("first")
    place = F.concat("first.pageid", F.lit("\0"), F.lpad(F.col("first.paragraph").cast("string"), 10, "0"))
    return passages.groupBy("passage").agg(first).select(place.alias("place"), "first.pageid", "passage")


def passages_in_reach(passages: DataFrame, prompts: DataFrame, max_chars: int = MAX_CHARS, first_look: int = FIRST_LOOK) -> DataFrame:
    """``(_query, rank, pageid, passage)``: for each prompt its nearest passages, up to ``max_chars`` characters in all.

    How many fit depends on their length.  Prompts whose passages leave room are
    searched again with a larger number; every passage has a character, so this ends.
    The search handles places and lengths only; texts are joined to the passages taken.
    """
    sized = passages.select("place", "vector", F.length("passage").alias("size"))
    chars = F.sum("size").over(Window.partitionBy("_query").orderBy("rank"))
    k, taken = first_look, None
    while True:
        hits = materialize(nearest_groups(
            sized, prompts, k=k, group="place", member="place", vector="vector", query_key="prompt", query_vector="_qvec", columns=("size",)
        ))
        totals = hits.groupBy("_query").agg(F.count("*").alias("n"), F.sum("size").alias("chars"))
        open_prompts = totals.where((F.col("n") == k) & (F.col("chars") <= max_chars)).select("_query")
        fits = hits.join(open_prompts, "_query", "left_anti").withColumn("chars", chars).where((F.col("rank") == 1) | (F.col("chars") <= max_chars))
        taken = fits if taken is None else taken.unionByName(fits)
        if open_prompts.isEmpty():
            return taken.join(passages.select("place", "pageid", "passage"), "place").select("_query", "rank", "pageid", "passage")
        prompts = materialize(prompts.join(open_prompts, F.col("prompt") == F.col("_query"), "left_semi"))
        k *= 4


def build_answer_context(spark: SparkSession, data_dir: str, embedder=None, max_chars: int = MAX_CHARS) -> DataFrame:
    """For each logged request to the article index, the passages to answer from, each after its page id in brackets."""
    embedder = embedder or default_embedder()
    requests = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt", "target"]).where("target = 'rmes'"))
    passages = distinct_passages(paragraphs(read_table(spark, data_dir, "articles", ["id", "row_no", "content"])))
    stored = materialize(embed_column(passages, "passage", "vector", embedder))
    taken = passages_in_reach(stored, materialize(embed_prompt_texts(requests, embedder)), max_chars)
    text = F.concat(F.lit("["), "pageid", F.lit("] "), "passage").alias("text")
    contexts = taken.groupBy("_query").agg(F.sort_array(F.collect_list(F.struct("rank", text))).alias("parts"))
    answers = requests.join(contexts, F.col("prompt") == F.col("_query"))
    return answers.select("query_id", F.size("parts").alias("passages"), F.array_join("parts.text", "\n\n").alias("context"))


# Reference SQL (DuckDB dialect): all passages ranked for all requests.
BUILD_ANSWER_CONTEXT_SQL = f"""WITH req AS (
    SELECT DISTINCT query_id, prompt FROM search_prompts WHERE target = 'rmes' AND prompt IS NOT NULL),
{PARAGRAPHS_SQL},
once AS (SELECT * FROM par QUALIFY row_number() OVER (PARTITION BY passage ORDER BY pageid, paragraph) = 1),
{hashing_embedding_sql("SELECT prompt FROM req UNION ALL SELECT passage FROM par")},
scored AS (
    SELECT r.query_id, p.*, {l2_distance_sql('v.vec', 'q.vec')} AS dst
    FROM req r JOIN emb q ON q.txt = r.prompt CROSS JOIN once p JOIN emb v ON v.txt = p.passage),
placed AS (
    SELECT *, row_number() OVER w AS place, sum(length(passage)) OVER w AS chars
    FROM scored WINDOW w AS (PARTITION BY query_id ORDER BY round(dst, 6), pageid, paragraph ROWS UNBOUNDED PRECEDING))
SELECT query_id, CAST(count(*) AS INTEGER) AS passages, string_agg('[' || pageid || '] ' || passage, chr(10) || chr(10) ORDER BY place) AS context
FROM placed WHERE place = 1 OR chars <= {MAX_CHARS} GROUP BY query_id
"""
