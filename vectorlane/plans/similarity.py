"""Jobs over the stored card vectors: near-duplicates, clusters and approximate search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.embedding import default_embedder
from vectorlane.operators.components import connected_components
from vectorlane.operators.kmeans import kmeans
from vectorlane.operators.pairs import _distinct_vectors, similar_pairs_exact, similar_pairs_lsh
from vectorlane.operators.vector_lists import nearest_in_lists, open_lists
from vectorlane.plans.search import distinct_requests, embed_prompt_texts
from vectorlane.session import fresh_dir
from vectorlane.sources.parquet import read_table

# Distance under which two short-prompt card vectors count as near-duplicates.
NEAR_DUPLICATE_DISTANCE = 0.1

# The quick card search may miss a card only for others at most this much farther away, as a share.
SEARCH_SLACK = 0.05


def _named_pairs(pairs: DataFrame, cards: DataFrame) -> DataFrame:
    names = cards.select("uuid", "name")
    a = names.select(F.col("uuid").alias("uuid_a"), F.col("name").alias("name_a"))
    b = names.select(F.col("uuid").alias("uuid_b"), F.col("name").alias("name_b"))
    return (
        pairs.select(F.col("key_a").alias("uuid_a"), F.col("key_b").alias("uuid_b"), "dst")
        .join(a, "uuid_a")
        .join(b, "uuid_b")
        .select("uuid_a", "uuid_b", "name_a", "name_b", "dst")
    )


def similar_card_pairs(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_DISTANCE) -> DataFrame:
    """Every pair of stored cards whose short-prompt vectors are within ``threshold`` (exact)."""
    cards = read_table(spark, data_dir, "card_emb", ["uuid", "name", "base_embedding"])
    pairs = similar_pairs_exact(cards, "uuid", "base_embedding", threshold)
    return _named_pairs(pairs, cards)


def approx_similar_card_pairs(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_DISTANCE) -> DataFrame:
    """Near-duplicate card pairs found by locality-sensitive hashing; every pair reported is real."""
    cards = read_table(spark, data_dir, "card_emb", ["uuid", "name", "base_embedding"])
    pairs = similar_pairs_lsh(cards, "uuid", "base_embedding", threshold)
    return _named_pairs(pairs, cards)


def near_duplicate_groups(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_DISTANCE) -> DataFrame:
    """Cards linked, transitively, by vectors within ``threshold``: one row per card in a group of two or more.

    Identical vectors are first collapsed to one node, so a vector shared by
    many cards never produces all pairs among them.
    """
    cards = read_table(spark, data_dir, "card_emb", ["uuid", "base_embedding"])
    reps, members = _distinct_vectors(cards, "uuid", "base_embedding")
    edges = similar_pairs_exact(reps, "uuid", "base_embedding", threshold, collapse_copies=False)
    comps = connected_components(edges, "key_a", "key_b")
    node_of = members.join(comps.withColumnRenamed("node", "_rep"), "_rep", "left").select(
        F.col("_member").alias("uuid"), F.coalesce("component", "_rep").alias("group_id")
    )
    sizes = node_of.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return node_of.join(sizes.where(F.col("group_size") >= 2), "group_id").select("uuid", "group_id", "group_size")


def kmeans_card_vectors(spark: SparkSession, data_dir: str, k: int = 16, max_steps: int = 20) -> DataFrame:
    """Stored short-prompt card vectors clustered into ``k`` groups; seeds are the smallest uuids."""
    cards = read_table(spark, data_dir, "card_emb", ["uuid", "base_embedding"])
    assigned, _ = kmeans(cards, "uuid", "base_embedding", k=k, max_steps=max_steps)
    return assigned


def approx_search_cards(
    spark: SparkSession, data_dir: str, embedder=None, k: int = 10, store: str | None = None, slack: float = SEARCH_SLACK
) -> DataFrame:
    """Card search per request that reads only lists of vectors near the prompt.

    The lists are read from the folder ``store`` if it holds some, and built and stored
    there otherwise (in a fresh folder under the checkpoint folder when none is given).
    """
    embedder = embedder or default_embedder()
    requests = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt"]))
    texts = embed_prompt_texts(requests, embedder, None, k)
    cards = read_table(spark, data_dir, "card_emb", ["uuid", "name", "base_embedding"])
    lists = open_lists(cards, "uuid", "base_embedding", store or fresh_dir(spark, "card-lists"))
    hits = nearest_in_lists(
        lists, texts, k=k, index_key="uuid", index_vector="base_embedding", index_columns=("name",),
        query_key="prompt", query_vector="_qvec", slack=slack,
    )
    return requests.select("query_id", "prompt").join(hits, "prompt").select("query_id", "rank", "uuid", "name", "dst")


# Reference SQL (DuckDB dialect) for the exact near-duplicate pairs.
SIMILAR_CARD_PAIRS_SQL = """
SELECT a.uuid AS uuid_a, b.uuid AS uuid_b, a.name AS name_a, b.name AS name_b, dst FROM (
    SELECT a.uuid AS ua, b.uuid AS ub, sqrt(list_reduce(list_transform(range(1, len(a.base_embedding) + 1),
        lambda i: (CAST(a.base_embedding[i] AS DOUBLE) - CAST(b.base_embedding[i] AS DOUBLE))
                * (CAST(a.base_embedding[i] AS DOUBLE) - CAST(b.base_embedding[i] AS DOUBLE))), lambda x, y: x + y)) AS dst
    FROM card_emb a JOIN card_emb b ON a.uuid < b.uuid
    WHERE a.base_embedding IS NOT NULL AND b.base_embedding IS NOT NULL
) p JOIN card_emb a ON a.uuid = p.ua JOIN card_emb b ON b.uuid = p.ub
WHERE dst <= 0.1
"""

# Reference SQL (DuckDB dialect) for the near-duplicate groups: edges of the
# pairs above, labels spread along edges until no smaller label arrives.
NEAR_DUPLICATE_GROUPS_SQL = (
    """
WITH RECURSIVE pairs AS ("""
    + SIMILAR_CARD_PAIRS_SQL
    + """), edges AS (
    SELECT uuid_a AS a, uuid_b AS b FROM pairs UNION SELECT uuid_b, uuid_a FROM pairs
), labels(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, l.label FROM labels l JOIN edges e ON e.a = l.node WHERE l.label < e.b
), groups AS (SELECT node AS uuid, min(label) AS group_id FROM labels GROUP BY node)
SELECT uuid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
)
