"""How well the definition index finds a noun from wording that was not indexed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.embedding import default_embedder, embed_column, hashing_embedding_sql
from vectorlane.functions.vectors import l2_distance, l2_distance_sql
from vectorlane.operators.answer_rank import answer_ranks
from vectorlane.operators.prepare import filter_pos
from vectorlane.session import materialize
from vectorlane.sources.parquet import read_table

log = logging.getLogger(__name__)


def later_definitions(dictionary: DataFrame) -> DataFrame:
    """``(line_no, word, definition)``: every further wording of a noun, where it stands first; the noun's first row is indexed."""
    nouns = filter_pos(dictionary)
    indexed = nouns.groupBy("word").agg(F.min("line_no").alias("line_no"))
    wordings = nouns.where(F.col("definition") != "").groupBy("word", "definition").agg(F.min("line_no").alias("line_no"))
    return wordings.join(indexed, ["word", "line_no"], "left_anti").select("line_no", "word", "definition")


def rank_summary(ranks: DataFrame) -> DataFrame:
    """One row: the shares of answers found first and within five, and the mean reciprocal rank."""
    share = lambda most: F.avg((F.col("found_rank") <= most).cast("double"))
    return ranks.agg(
        F.count("*").alias("probes"), share(1).alias("found_first"), share(5).alias("found_in_five"), F.avg(1 / F.col("found_rank")).alias("mean_reciprocal_rank")
    )


def definition_search_quality(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """For each definition that was not indexed, the rank at which a search for it finds its noun; the summary is logged."""
    index = read_table(spark, data_dir, "definition_emb", ["word", "embedding"]).where(F.col("embedding").isNotNull())
    probes = later_definitions(read_table(spark, data_dir, "en_dictionary", ["line_no", "word", "pos", "definition"]))
    stored = probes.join(index.select("word"), "word", "left_semi")
    asked = embed_column(stored, "definition", "vector", embedder or default_embedder()).join(index, "word")
    measured = materialize(asked.select("line_no", "word", "vector", l2_distance("embedding", "vector").alias("dst")))
    ranks = answer_ranks(
        index, measured, key="word", vector="embedding", query_key="line_no", query_vector="vector", answer="word", distance=F.col("dst")
    )
    found = materialize(measured.select("line_no", "word", "dst").join(ranks, F.col("line_no") == F.col("_qkey")).drop("_qkey"))
    log.info("definition search: %s", rank_summary(found).first().asDict())
    return found


# Reference SQL (DuckDB dialect): each probe against every stored vector.
DEFINITION_SEARCH_QUALITY_SQL = f"""WITH nouns AS (SELECT * FROM en_dictionary WHERE pos = 'n.' AND word IS NOT NULL),
probes AS (
    SELECT line_no, word, definition FROM nouns n
    WHERE definition <> '' AND line_no > (SELECT min(line_no) FROM nouns f WHERE f.word = n.word)
      AND NOT EXISTS (SELECT 1 FROM nouns e WHERE e.word = n.word AND e.definition = n.definition AND e.line_no < n.line_no)),
{hashing_embedding_sql("SELECT definition FROM probes")},
scored AS (
    SELECT p.line_no, p.word, d.word AS other, {l2_distance_sql('d.embedding', 'q.vec')} AS dst
    FROM probes p JOIN emb q ON q.txt = p.definition CROSS JOIN definition_emb d WHERE d.embedding IS NOT NULL)
SELECT a.line_no, a.word, a.dst, 1 + count(b.other) AS found_rank
FROM scored a LEFT JOIN scored b ON b.line_no = a.line_no AND (b.dst < a.dst OR (b.dst = a.dst AND b.other < a.word))
WHERE a.other = a.word GROUP BY a.line_no, a.word, a.dst
"""
