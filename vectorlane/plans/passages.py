"""Article search by passage: a long article is found by the paragraph that answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.embedding import default_embedder, embed_column, hashing_embedding_sql
from vectorlane.functions.vectors import l2_distance_sql
from vectorlane.operators.nearest_groups import nearest_groups
from vectorlane.operators.prepare import first_per_key
from vectorlane.plans.search import DEFAULT_K, distinct_requests, embed_prompt_texts
from vectorlane.sources.parquet import read_table

#: Lines of nothing but white space part paragraphs.
BLANK_LINES = r"\n[ \t\r\n]*\n"
WHITE_SPACE = " \t\r\n"


def paragraphs(articles: DataFrame) -> DataFrame:
    """``(pageid, paragraph, passage)``: the trimmed, non-empty paragraphs of each article, numbered from 1.

    Of several rows with content, an id's first one in file order counts.
    """
    present = articles.where(F.col("content").isNotNull()).select(F.col("id").alias("pageid"), "content", "row_no")
    first = first_per_key(present, "pageid", "row_no", ["content"])
    trimmed = F.transform(F.split("content", BLANK_LINES), lambda part: F.btrim(part, F.lit(WHITE_SPACE)))
    numbered = first.select("pageid", F.posexplode(F.filter(trimmed, lambda part: part != "")).alias("place", "passage"))
    return numbered.select("pageid", (F.col("place") + 1).alias("paragraph"), "passage")


def search_passages(requests: DataFrame, passages: DataFrame, embedder, k: int = DEFAULT_K) -> DataFrame:
    """For each request (query_id, prompt), the ``k`` articles with the nearest passage, each with that passage."""
    hits = nearest_groups(
        embed_column(passages, "passage", "vector", embedder), embed_prompt_texts(requests, embedder), k=k,
        group="pageid", member="paragraph", vector="vector", query_key="prompt", query_vector="_qvec", columns=("passage",),
    )
    return requests.select("query_id", "prompt").join(hits, F.col("prompt") == F.col("_query")).drop("prompt", "_query")


def search_article_paragraphs(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """The five articles with the best passage for every logged request to the article index."""
    prompts = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt", "target"]))
    passages = paragraphs(read_table(spark, data_dir, "articles", ["id", "row_no", "content"]))
    found = search_passages(prompts.where("target = 'rmes'"), passages, embedder or default_embedder())
    return found.select("query_id", "rank", "pageid", "paragraph", "passage", "dst")


# Reference SQL (DuckDB dialect): the numbered paragraphs of each article.
PARAGRAPHS_SQL = """parts AS (
    SELECT id AS pageid, list_filter(list_transform(string_split_regex(content, '\\n[ \\t\\r\\n]*\\n'),
        lambda p: trim(p, chr(32) || chr(9) || chr(13) || chr(10))), lambda p: p <> '') AS passages
    FROM (SELECT id, content, row_number() OVER (PARTITION BY id ORDER BY row_no) AS rn FROM articles WHERE content IS NOT NULL)
    WHERE rn = 1),
par AS (SELECT pageid, unnest(range(1, len(passages) + 1)) AS paragraph, unnest(passages) AS passage FROM parts)"""

# Reference SQL (DuckDB dialect): all passages ranked for all requests.
SEARCH_ARTICLE_PARAGRAPHS_SQL = f"""WITH req AS (
    SELECT DISTINCT query_id, prompt FROM search_prompts WHERE target = 'rmes' AND prompt IS NOT NULL),
{PARAGRAPHS_SQL},
{hashing_embedding_sql("SELECT prompt FROM req UNION ALL SELECT passage FROM par")},
scored AS (
    SELECT r.query_id, p.pageid, p.paragraph, p.passage, {l2_distance_sql('v.vec', 'q.vec')} AS dst
    FROM req r JOIN emb q ON q.txt = r.prompt CROSS JOIN par p JOIN emb v ON v.txt = p.passage),
best AS (
    SELECT *, row_number() OVER (PARTITION BY query_id, pageid ORDER BY round(dst, 6), paragraph) AS place FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, pageid, CAST(paragraph AS INTEGER) AS paragraph, passage, dst FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(dst, 6), pageid) AS rank FROM best WHERE place = 1
) WHERE rank <= 5
"""
