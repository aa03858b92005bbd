"""Refreshing the stored card index, so that it says what today's catalogue says."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from vectorlane.functions.embedding import default_embedder, embed_columns
from vectorlane.functions.prompts import CARD_BASE_PROMPT, CARD_FULL_PROMPT, render
from vectorlane.operators.prepare import card_representatives
from vectorlane.plans.indexing import CARD_PROMPTS_SQL, CORPUS_COLUMNS
from vectorlane.session import materialize
from vectorlane.sources.parquet import read_table
from vectorlane.store.spec import CARD_EMB, check_rows, normalize
from vectorlane.store.tables import claim_embedder, read_stored
from vectorlane.store.versions import current_path, replace_table


def refresh_cards(spark: SparkSession, cards: DataFrame, index_path: str, recorded: DataFrame | None = None, embedder=None) -> int:
    """Make the card index hold exactly one row per card name of the catalogue; return how many rows were embedded.

    A stored row stays as it is if its printing still represents the name and its
    vectors were built from today's short prompt.  New, superseded and reworded cards
    are embedded, vanished ones go.  The short prompts are kept beside the vectors;
    ``recorded`` (uuid, base_prompt) tells those of rows stored before that.

    Everything is checked before anything is embedded, and the new table takes the
    old one's place in one step: a refresh that fails changes nothing, and one that
    finds no difference neither embeds nor writes.
    """
    embedder = embedder or default_embedder()
    claim_embedder(spark, index_path, CARD_EMB, embedder)
    representatives = card_representatives(cards)
    today = materialize(representatives.select(
        "uuid", "name", render(CARD_BASE_PROMPT, representatives).alias("base_prompt"), render(CARD_FULL_PROMPT, representatives).alias("full_prompt")
    ))
    check_rows(normalize(today.withColumns({v: F.lit(None) for v in CARD_EMB.vector_columns}), CARD_EMB), CARD_EMB, strict_key=True)

    schema = T.StructType([*CARD_EMB.schema.fields, T.StructField("base_prompt", T.StringType())])
    stored = spark.read.schema(schema).parquet(current_path(spark, index_path))
    # The comparison reads keys and prompts only; vectors are read for the rows that stay.
    usable = F.col("base_embedding").isNotNull() & F.col("full_embedding").isNotNull()
    known = stored.select("uuid", F.col("name").alias("_name"), F.col("base_prompt").alias("_prompt"), usable.alias("_usable"))
    if recorded is not None:
        known = known.join(recorded.select("uuid", F.col("base_prompt").alias("_recorded")), "uuid", "left").withColumn("_prompt", F.coalesce("_prompt", "_recorded"))
    same = F.col("_usable") & (F.col("_prompt") == F.col("base_prompt"))
    kept = materialize(today.join(known, "uuid").where(same).select("uuid", "name", "base_prompt", F.col("name").eqNullSafe(F.col("_name")).alias("_same_name")))
    changed = materialize(today.join(kept.select("uuid"), "uuid", "left_anti"))
    embedded = changed.count()
    if not embedded and kept.where("NOT _same_name").isEmpty() and kept.count() == stored.count():
        return 0

    new = materialize(embed_columns(changed, {"base_embedding": "base_prompt", "full_embedding": "full_prompt"}, embedder).select(*schema.names))
    check_rows(normalize(new, CARD_EMB), CARD_EMB)
    old = stored.drop("name", "base_prompt").join(kept.drop("_same_name"), "uuid").select(*schema.names)
    replace_table(old.unionByName(new), index_path)
    return embedded


def refresh_card_index(spark: SparkSession, data_dir: str, index_path: str, embedder=None) -> DataFrame:
    """Refresh the card index at ``index_path`` from the catalogue and prompt records of ``data_dir``; return the index."""
    cards = read_table(spark, data_dir, "cards", CORPUS_COLUMNS["cards"])
    refresh_cards(spark, cards, index_path, read_table(spark, data_dir, "card_emb_prompts"), embedder)
    return read_stored(spark, index_path, CARD_EMB)


# Reference SQL (DuckDB dialect): the whole index after a refresh of the given one.
REFRESH_CARD_INDEX_SQL = CARD_PROMPTS_SQL + """
SELECT n.uuid, n.name, CASE WHEN s.uuid IS NULL THEN b.vec ELSE s.base_embedding END AS base_embedding,
    CASE WHEN s.uuid IS NULL THEN f.vec ELSE s.full_embedding END AS full_embedding
FROM new_cards n JOIN emb b ON b.txt = n.base_prompt JOIN emb f ON f.txt = n.full_prompt
LEFT JOIN (
    SELECT e.*, p.base_prompt FROM card_emb e JOIN card_emb_prompts p ON p.uuid = e.uuid
    WHERE base_embedding IS NOT NULL AND full_embedding IS NOT NULL) s ON s.uuid = n.uuid AND s.base_prompt = n.base_prompt
"""
