"""A bilingual glossary drawn from the vector space that all languages share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.vectors import l2_distance_sql
from vectorlane.operators.mutual_choice import mutual_choices
from vectorlane.operators.prepare import filter_pos, first_per_key
from vectorlane.sources.parquet import read_table


def build_bilingual_glossary(spark: SparkSession, data_dir: str, neighbours: int = 10) -> DataFrame:
    """French and English nouns that choose each other by their vectors, with the English noun's first definition.

    A noun whose first line has no definition gets an empty one, and a word that the
    dictionary doesn't list as a noun gets NULL.
    """
    french, english = (
        read_table(spark, data_dir, name, ["word", "embedding"]).select(F.col("word").alias("key"), F.col("embedding").alias("vector"))
        for name in ("word_emb", "definition_emb")
    )
    pairs = mutual_choices(french, english, neighbours).withColumnsRenamed({"left_key": "fr_word", "right_key": "en_word"})
    nouns = filter_pos(read_table(spark, data_dir, "en_dictionary", ["line_no", "word", "pos", "definition"]))
    first = first_per_key(nouns, "word", "line_no", ["definition"]).select(F.col("word").alias("en_word"), F.coalesce("definition", F.lit("")).alias("definition"))
    return pairs.join(first, "en_word", "left").select("fr_word", "en_word", "definition", "dst", "gap")


# Reference SQL (DuckDB dialect): all pairs of words measured.
BUILD_BILINGUAL_GLOSSARY_SQL = f"""
WITH pairs AS (
    SELECT f.word AS fr, e.word AS en, {l2_distance_sql('f.embedding', 'e.embedding')} AS dst
    FROM word_emb f CROSS JOIN definition_emb e WHERE f.embedding IS NOT NULL AND e.embedding IS NOT NULL),
near AS (
    SELECT *, row_number() OVER (PARTITION BY fr ORDER BY dst) AS for_fr, row_number() OVER (PARTITION BY en ORDER BY dst) AS for_en FROM pairs),
gaps AS (
    SELECT p.*, 2 * dst - f.reach - e.reach AS gap FROM pairs p
    JOIN (SELECT fr, avg(dst) AS reach FROM near WHERE for_fr <= 10 GROUP BY fr) f ON f.fr = p.fr
    JOIN (SELECT en, avg(dst) AS reach FROM near WHERE for_en <= 10 GROUP BY en) e ON e.en = p.en),
chosen AS (
    SELECT *, row_number() OVER (PARTITION BY fr ORDER BY round(gap, 6), en) AS by_fr, row_number() OVER (PARTITION BY en ORDER BY round(gap, 6), fr) AS by_en
    FROM gaps),
nouns AS (SELECT word, coalesce(definition, '') AS definition FROM en_dictionary WHERE pos = 'n.' QUALIFY row_number() OVER (PARTITION BY word ORDER BY line_no) = 1)
SELECT fr AS fr_word, en AS en_word, definition, dst, gap FROM chosen LEFT JOIN nouns ON word = en WHERE by_fr = 1 AND by_en = 1
"""
