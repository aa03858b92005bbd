"""Embedding corpora and prompts with any embedder, in batches on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.embedding import embed_column
from vectorlane.plans.search import distinct_requests
from vectorlane.sources.parquet import read_table


def embed_texts(spark: SparkSession, data_dir: str, embedder) -> DataFrame:
    """Vectors of every article content and every logged prompt: ``(source, key, embedding)``.

    Articles are keyed by their row number (every row with content, repeated
    ids included); prompts by request id, repeated deliveries once.  Each
    distinct text is sent to the model once.
    """
    articles = read_table(spark, data_dir, "articles", ["row_no", "content"]).where(F.col("content").isNotNull()).select(
        F.lit("articles").alias("source"), F.col("row_no").cast("string").alias("key"), F.col("content").alias("text")
    )
    prompts = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt"])).select(
        F.lit("search_prompts").alias("source"), F.col("query_id").cast("string").alias("key"), F.col("prompt").alias("text")
    )
    rows = articles.unionByName(prompts)
    vectors = embed_column(rows.select("text").distinct(), "text", "embedding", embedder)
    # Packed texts look small enough to broadcast, but would all pass through the driver.
    return rows.join(vectors.hint("merge"), "text").select("source", "key", "embedding")
