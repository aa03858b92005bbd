"""Article search by meaning and by exact words together, for names and rare terms that vectors blur."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vectorlane.functions.embedding import default_embedder, hashing_embedding_sql
from vectorlane.functions.vectors import l2_distance_sql
from vectorlane.operators.candidate_ranks import ranks_by_distance, ranks_by_value
from vectorlane.operators.nearest_groups import nearest_groups
from vectorlane.operators.prepare import first_per_key
from vectorlane.operators.term_scores import asked_terms, best_by_terms, term_weights
from vectorlane.plans.search import DEFAULT_K, distinct_requests, embed_prompt_texts
from vectorlane.session import materialize
from vectorlane.sources.parquet import read_table

#: Added to every rank, so that the very first places don't outweigh all others.
OFFSET = 60


def fused_search(texts: DataFrame, articles: DataFrame, index: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` articles with the highest sum of 1 / (60 + rank) over both rankings, for each of ``texts`` (query, vector).

    ``articles`` has key and content, ``index`` key and vector.  The first ``k`` places
    of one ranking are worth 1 / (60 + k) or more.  An article beyond place 60 + 2k in
    both is worth less, so only the rows before that place compete, and the result is exact.
    """
    depth = OFFSET + 2 * k
    asked = materialize(asked_terms(texts, "query"))
    weights = materialize(term_weights(articles, asked, key="key", text="content"))
    by_words = best_by_terms(weights, asked, depth)
    by_vector = nearest_groups(index, texts, k=depth, group="key", member="key", vector="vector", query_key="query", query_vector="vector")
    candidates = materialize(by_words.select("query", "key").union(by_vector.select("_query", "key")).distinct())

    ranks = candidates.join(ranks_by_distance(index, texts, candidates).withColumnRenamed("rank", "vector_rank"), ["query", "key"], "left")
    ranks = ranks.join(ranks_by_value(weights, asked, candidates).withColumnRenamed("rank", "word_rank"), ["query", "key"], "left")
    worth = lambda rank: F.coalesce(1 / (OFFSET + F.col(rank)), F.lit(0.0))
    fused = ranks.withColumn("fused", F.round(worth("vector_rank") + worth("word_rank"), 9))
    order = Window.partitionBy("query").orderBy(F.desc("fused"), "key")
    return fused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hybrid_search_articles(spark: SparkSession, data_dir: str, embedder=None, k: int = DEFAULT_K) -> DataFrame:
    """For each logged request to the article index, the ``k`` articles that vectors and words together place highest.

    Prompts that differ in letter case only are searched once.
    """
    requests = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt", "target"]).where("target = 'rmes'"))
    texts = materialize(embed_prompt_texts(requests, embedder or default_embedder()).select(F.col("prompt").alias("query"), F.col("_qvec").alias("vector")))
    rows = read_table(spark, data_dir, "articles", ["id", "row_no", "content"]).where(F.col("content").isNotNull())
    articles = first_per_key(rows, "id", "row_no", ["content"]).withColumnRenamed("id", "key")
    index = read_table(spark, data_dir, "article_emb", ["pageid", "embedding"]).select(F.col("pageid").alias("key"), F.col("embedding").alias("vector"))
    found = fused_search(texts, articles, index, k)
    return requests.join(found, F.col("prompt") == F.col("query")).select("query_id", "rank", F.col("key").alias("pageid"), "vector_rank", "word_rank", "fused")


# Reference SQL (DuckDB dialect): both rankings in full.
HYBRID_SEARCH_ARTICLES_SQL = f"""WITH req AS (
    SELECT DISTINCT query_id, prompt FROM search_prompts WHERE target = 'rmes' AND prompt IS NOT NULL),
{hashing_embedding_sql("SELECT prompt FROM req")},
near AS (
    SELECT r.query_id, a.pageid, row_number() OVER (PARTITION BY r.query_id ORDER BY round({l2_distance_sql('a.embedding', 'q.vec')}, 6), a.pageid) AS vector_rank
    FROM req r JOIN emb q ON q.txt = r.prompt CROSS JOIN article_emb a WHERE a.embedding IS NOT NULL),
docs AS (
    SELECT id, regexp_extract_all(lower(nfc_normalize(content)), '[\\p{{L}}\\p{{Nd}}]+') AS terms
    FROM articles WHERE content IS NOT NULL AND id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1),
total AS (SELECT count(*) AS n, avg(len(terms)) AS mean FROM docs),
held AS (SELECT id, size, term, count(*) AS f FROM (SELECT id, len(terms) AS size, unnest(terms) AS term FROM docs) GROUP BY ALL),
spread AS (SELECT term, count(*) AS n FROM held GROUP BY term),
asked AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(nfc_normalize(prompt)), '[\\p{{L}}\\p{{Nd}}]+')) AS term FROM req),
scored AS (
    SELECT query_id, id AS pageid, sum(ln(1 + (t.n - s.n + 0.5) / (s.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))) AS score
    FROM asked JOIN held USING (term) JOIN spread s USING (term) CROSS JOIN total t GROUP BY query_id, id),
worded AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, pageid) AS word_rank FROM scored),
fused AS (
    SELECT query_id, pageid, vector_rank, word_rank, round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + word_rank), 0), 9) AS fused
    FROM near FULL JOIN worded USING (query_id, pageid))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY fused DESC, pageid) AS INTEGER) AS rank, pageid, vector_rank, word_rank, fused
FROM fused QUALIFY rank <= 5
"""
