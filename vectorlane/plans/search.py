"""Search jobs: logged prompts, or stored vectors, against the stored indexes.

Every job embeds each distinct prompt text once, scores it against the whole
index with the exact nearest-neighbour operator and joins the ranking back to
the requests that asked for it.  Ties in distance are broken by the index key,
NULL vectors rank last, and an index with fewer rows than asked for returns
them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vectorlane.functions.embedding import default_embedder, embed_column
from vectorlane.operators.knn import nearest_neighbours
from vectorlane.session import materialize
from vectorlane.sources.parquet import read_table

DEFAULT_K = 5

# Index layouts: key column, label column and the vector column searched.
INDEX_LAYOUT = {
    "article_emb": ("pageid", "pageid", "embedding"),
    "card_emb": ("uuid", "name", "base_embedding"),
    "word_emb": ("word", "word", "embedding"),
    "definition_emb": ("word", "word", "embedding"),
}

# Request targets and the index each one searches; any other target, NULL
# included, searches the definition index.
TARGET_INDEX = {"rmes": "article_emb", "mtg": "card_emb"}
FALLBACK_INDEX = "definition_emb"


def distinct_requests(prompts: DataFrame) -> DataFrame:
    """One row per request id with a prompt; repeated deliveries count once."""
    return prompts.where(F.col("prompt").isNotNull()).dropDuplicates(["query_id"])


def embed_prompt_texts(requests: DataFrame, embedder, k_column: str | None = None, default_k: int = DEFAULT_K,
                       space: str | None = None) -> DataFrame:
    """Each distinct prompt text (per ``space``) with its vector and the largest k any request asks of it.

    Every distinct text is embedded once, even when several spaces ask for it.
    The result is meant to be read once, by the search that broadcasts it.
    """
    keys = ["prompt", *([space] if space else [])]
    if k_column is None:
        texts = requests.select(*keys).distinct().withColumn("_kmax", F.lit(default_k).cast("bigint"))
    else:
        k_value = F.coalesce(F.col(k_column).cast("bigint"), F.lit(default_k).cast("bigint"))
        texts = requests.groupBy(*keys).agg(F.max(k_value).alias("_kmax"))
    if space is None:
        return embed_column(texts, "prompt", "_qvec", embedder)
    vectors = embed_column(requests.select("prompt").distinct(), "prompt", "_qvec", embedder)
    return texts.join(vectors, "prompt")


def answer_requests(
    requests: DataFrame,
    index: DataFrame,
    embedder,
    *,
    k: int = DEFAULT_K,
    index_key: str,
    index_vector: str,
    index_columns: tuple[str, ...] = (),
    k_column: str | None = None,
    skip_null_vectors: bool = False,
    keep_vector: bool = False,
    space: str | None = None,
) -> DataFrame:
    """The nearest index rows for every request, ranked per ``query_id`` (and ``space``).

    Ranks are computed once per distinct prompt text and shared by all the
    requests that repeat it; ``k_column`` gives each request its own limit.
    With ``space``, each request is answered from the index rows of its own
    space only, all spaces in one pass.
    """
    texts = embed_prompt_texts(requests, embedder, k_column, k, space)
    hits = nearest_neighbours(
        index,
        texts,
        k=k,
        # A fixed k lets the final ranking use a literal limit.
        k_column="_kmax" if k_column is not None else None,
        index_key=index_key,
        index_vector=index_vector,
        index_columns=index_columns,
        query_key="prompt",
        query_vector="_qvec",
        query_key_alias="_prompt",
        skip_null_vectors=skip_null_vectors,
        keep_vector=keep_vector,
        space=space,
    )
    req_cols = [F.col("query_id"), F.col("prompt")] + ([F.col(space)] if space else [])
    if k_column is not None:
        req_cols.append(F.coalesce(F.col(k_column).cast("bigint"), F.lit(k).cast("bigint")).alias("_klimit"))
    reqs = requests.select(*req_cols)
    cond = reqs["prompt"] == hits["_prompt"]
    if space:
        cond = cond & (reqs[space] == hits[space])
    joined = reqs.join(hits, cond).drop("_prompt", "prompt")
    if space:
        joined = joined.drop(hits[space])
    if k_column is not None:
        joined = joined.where(F.col("rank") <= F.col("_klimit")).drop("_klimit")
    return joined


def stacked_indexes(spark: SparkSession, data_dir: str, names: dict[str, str]) -> DataFrame:
    """Several indexes as one table ``(_space, key, label, vector)``; ``names`` maps space to index."""
    out = None
    for space, name in names.items():
        key, label, vector = INDEX_LAYOUT[name]
        part = read_table(spark, data_dir, name, sorted({key, label, vector})).select(
            F.lit(space).alias("_space"),
            F.col(key).cast("string").alias("key"),
            F.col(label).cast("string").alias("label"),
            F.col(vector).alias("vector"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt", "target", "k"]))


def search_table(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Five nearest rows of the index each request's target names, labelled by that index.

    ``rmes`` searches the article index (label ``pageid``), ``mtg`` the card
    index by short-prompt vector (label ``name``); any other target, NULL
    included, searches the definition index (label ``word``).  The three
    indexes are scanned together in one pass.
    """
    embedder = embedder or default_embedder()
    route = F.lit(FALLBACK_INDEX)
    for target, name in TARGET_INDEX.items():
        route = F.when(F.col("target") == target, F.lit(name)).otherwise(route)
    requests = _prompts(spark, data_dir).withColumn("_space", route)
    index = stacked_indexes(spark, data_dir, {n: n for n in (*TARGET_INDEX.values(), FALLBACK_INDEX)})
    hits = answer_requests(
        requests, index, embedder, k=DEFAULT_K, index_key="key", index_vector="vector", index_columns=("label",),
        space="_space",
    )
    return hits.select("query_id", "rank", "label", "dst")


def search_words(spark: SparkSession, data_dir: str, embedder=None, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` nearest French words of the word index for every request."""
    embedder = embedder or default_embedder()
    index = read_table(spark, data_dir, "word_emb", ["word", "language", "embedding"])
    hits = answer_requests(
        _prompts(spark, data_dir), index, embedder, k=k, index_key="word", index_vector="embedding", index_columns=("language",)
    )
    return hits.select("query_id", "rank", "word", "language", "dst")


def search_every_index(spark: SparkSession, data_dir: str, embedder=None, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` nearest rows of each of the four indexes for every request, tagged by index."""
    embedder = embedder or default_embedder()
    names = list(INDEX_LAYOUT)
    requests = _prompts(spark, data_dir).withColumn("_space", F.explode(F.array(*[F.lit(n) for n in names])))
    index = stacked_indexes(spark, data_dir, {n: n for n in names})
    hits = answer_requests(
        requests, index, embedder, k=k, index_key="key", index_vector="vector", index_columns=("label",), space="_space"
    )
    return hits.select("query_id", F.col("_space").alias("index_name"), "rank", "key", "label", "dst")


def search_cards(spark: SparkSession, data_dir: str, vector: str = "base_embedding", embedder=None) -> DataFrame:
    """Each request's k nearest printings (k from the request, 5 when NULL) by one card vector.

    Name and text come from the catalogue, and only stored cards that have a
    catalogue row compete for a place.  Stored cards without one are found by keys
    alone and left out before the ranking; Spark broadcasts their keys if they are
    few.  Only the rows that hold a place are then joined to the catalogue.  A card
    with several catalogue rows takes a place for each, so the rows are ranked again.
    """
    embedder = embedder or default_embedder()
    card_emb = read_table(spark, data_dir, "card_emb", ["uuid", vector])
    catalogue = card_catalogue(read_table(spark, data_dir, "cards", ["uuid", "name", "text"]))
    orphans = materialize(card_emb.select("uuid").join(catalogue.select("uuid"), "uuid", "left_anti"))
    requests = _prompts(spark, data_dir)
    ranked = nearest_neighbours(
        card_emb.join(orphans, "uuid", "left_anti"), embed_prompt_texts(requests, embedder, "k", DEFAULT_K), k=DEFAULT_K, k_column="_kmax",
        index_key="uuid", index_vector=vector, query_key="prompt", query_vector="_qvec", query_key_alias="_prompt",
    )
    order = Window.partitionBy("_prompt").orderBy(F.asc_nulls_last("dst"), F.asc("uuid"))
    reranked = ranked.drop("rank").join(catalogue, "uuid").withColumn("rank", F.row_number().over(order))
    reqs = requests.select(
        "query_id", "prompt", F.coalesce(F.col("k").cast("bigint"), F.lit(DEFAULT_K).cast("bigint")).alias("_klimit")
    )
    joined = reqs.join(reranked, reqs["prompt"] == reranked["_prompt"]).where(F.col("rank") <= F.col("_klimit"))
    return joined.select("query_id", "rank", "uuid", "name", "text", "dst")


def card_catalogue(cards: DataFrame) -> DataFrame:
    """Catalogue rows keyed by lower-cased uuid; identical repeated rows count once."""
    return cards.select(F.lower("uuid").alias("uuid"), "name", "text").distinct()


def search_cards_base(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Card search on the short-prompt vectors."""
    return search_cards(spark, data_dir, "base_embedding", embedder)


def search_cards_full(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Card search on the long-prompt vectors, ranked on their own."""
    return search_cards(spark, data_dir, "full_embedding", embedder)


def nearest_article_per_prompt(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """For each request, the nearest article with a vector, returned with that stored vector."""
    embedder = embedder or default_embedder()
    index = read_table(spark, data_dir, "article_emb", ["pageid", "embedding"])
    hits = answer_requests(
        _prompts(spark, data_dir),
        index,
        embedder,
        k=1,
        index_key="pageid",
        index_vector="embedding",
        skip_null_vectors=True,
        keep_vector=True,
    )
    return hits.select("query_id", "pageid", "embedding")


def nearest_per_vector(
    queries: DataFrame, index: DataFrame, *, k: int, query_key: str, key_alias: str, index_key: str, index_columns=()
) -> DataFrame:
    """The ``k`` rows of ``index`` nearest to each stored vector of ``queries``."""
    return nearest_neighbours(
        index,
        queries.where(F.col("embedding").isNotNull()),
        k=k,
        index_key=index_key,
        index_vector="embedding",
        index_columns=index_columns,
        query_key=query_key,
        query_vector="embedding",
        query_key_alias=key_alias,
    )


def words_near_each_article(spark: SparkSession, data_dir: str, index_name: str = "word_emb", k: int = 10) -> DataFrame:
    """For every article vector, the ``k`` nearest rows of a word index."""
    articles = read_table(spark, data_dir, "article_emb", ["pageid", "embedding"])
    words = read_table(spark, data_dir, index_name, ["word", "language", "embedding"])
    hits = nearest_per_vector(
        articles, words, k=k, query_key="pageid", key_alias="pageid", index_key="word", index_columns=("language",)
    )
    return hits.select("pageid", "rank", "word", "language", "dst")


def definitions_near_each_article(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every article vector, the ``k`` nearest English noun definitions."""
    return words_near_each_article(spark, data_dir, "definition_emb", k)


def search_two_hop(spark: SparkSession, data_dir: str, embedder=None, k: int = 10) -> DataFrame:
    """Nearest article per request, then the words and definitions nearest to that article's vector.

    The second hop starts from the stored article vector, not from the prompt,
    and is computed once per distinct article however many requests reach it;
    both word indexes are scanned in one pass.
    """
    hop1 = materialize(nearest_article_per_prompt(spark, data_dir, embedder))
    targets = {"word": "word_emb", "definition": "definition_emb"}
    seeds = hop1.select("pageid", "embedding").dropDuplicates(["pageid"]).withColumn(
        "_space", F.explode(F.array(*[F.lit(t) for t in targets]))
    )
    words = None
    for target, name in targets.items():
        part = read_table(spark, data_dir, name, ["word", "language", "embedding"]).withColumn("_space", F.lit(target))
        words = part if words is None else words.unionByName(part)
    second = nearest_neighbours(
        words, seeds, k=k, index_key="word", index_vector="embedding", index_columns=("language",),
        query_key="pageid", query_vector="embedding", query_key_alias="_seed", space="_space",
    )
    joined = hop1.select("query_id", "pageid").join(second, F.col("pageid") == F.col("_seed"))
    return joined.select("query_id", "pageid", F.col("_space").alias("target"), "rank", "word", "language", "dst")


def nearest_definition_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each French word matched to the English noun whose definition vector is nearest."""
    words = read_table(spark, data_dir, "word_emb", ["word", "embedding"])
    definitions = read_table(spark, data_dir, "definition_emb", ["word", "embedding"]).where(F.col("embedding").isNotNull())
    hits = nearest_per_vector(words, definitions, k=1, query_key="word", key_alias="fr_word", index_key="word")
    return hits.select("fr_word", F.col("word").alias("en_word"), "dst")


def related_definitions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each English noun, the ``k`` other nouns with the nearest definition vectors."""
    definitions = read_table(spark, data_dir, "definition_emb", ["word", "embedding"]).where(F.col("embedding").isNotNull())
    hits = nearest_neighbours(
        definitions,
        definitions,
        k=k,
        index_key="word",
        index_vector="embedding",
        query_key="word",
        query_vector="embedding",
        query_key_alias="_word",
        exclude_same_key=True,
    )
    return hits.select(F.col("_word").alias("word"), "rank", F.col("word").alias("related"), "dst")


def embed_prompts(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Every logged request with the vector of its prompt, each distinct text embedded once."""
    embedder = embedder or default_embedder()
    requests = _prompts(spark, data_dir).select("query_id", "prompt")
    texts = embed_prompt_texts(requests, embedder)
    joined = requests.join(texts.select(F.col("prompt").alias("_p"), "_qvec"), F.col("prompt") == F.col("_p"))
    return joined.select("query_id", F.col("_qvec").alias("embedding"))


# Link prefix of the published statistical-source pages the articles describe.
ARTICLE_LINK_PREFIX = "https://www.insee.fr/fr/metadonnees/source/serie/"


def label_results(results: DataFrame, prefix: str = ARTICLE_LINK_PREFIX) -> DataFrame:
    """A link per page and a label ``(dst at three decimals) pageid``; NULL dst gives NULL label."""
    label = F.when(
        F.col("dst").isNotNull(), F.concat(F.lit("("), F.format_string("%.3f", F.col("dst")), F.lit(") "), F.col("pageid"))
    )
    return results.withColumn("link", F.concat(F.lit(prefix), F.col("pageid"))).withColumn("label", label)


def label_article_results(spark: SparkSession, data_dir: str, embedder=None, prefix: str = ARTICLE_LINK_PREFIX) -> DataFrame:
    """Article search results of the requests targeting the article index, with links and labels."""
    embedder = embedder or default_embedder()
    requests = _prompts(spark, data_dir).where(F.col("target") == "rmes")
    index = read_table(spark, data_dir, "article_emb", ["pageid", "embedding"])
    hits = answer_requests(requests, index, embedder, k=DEFAULT_K, index_key="pageid", index_vector="embedding")
    return label_results(hits, prefix).select("query_id", "rank", "pageid", "link", "label", "dst")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what each search returns, with the hashing embedder written in SQL.  The
# tests compare the jobs above with them.

_REQUESTS_SQL = (
    "req AS (SELECT DISTINCT ON (query_id) query_id, prompt, target, k FROM search_prompts"
    " WHERE prompt IS NOT NULL ORDER BY query_id)"
)


def _with_prompts(body: str, extra_ctes: str = "") -> str:
    from vectorlane.functions.embedding import hashing_embedding_sql

    ctes = [_REQUESTS_SQL, hashing_embedding_sql("SELECT prompt FROM req", "emb")]
    if extra_ctes:
        ctes.append(extra_ctes)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _l2(a: str, b: str) -> str:
    from vectorlane.functions.vectors import l2_distance_sql

    return l2_distance_sql(a, b)


_STACKED_SQL = """idx AS (
    SELECT 'article_emb' AS space, pageid AS key, pageid AS label, embedding AS vec FROM article_emb
    UNION ALL SELECT 'card_emb', uuid, name, base_embedding FROM card_emb
    UNION ALL SELECT 'word_emb', word, word, embedding FROM word_emb
    UNION ALL SELECT 'definition_emb', word, word, embedding FROM definition_emb)"""

SEARCH_TABLE_SQL = _with_prompts(
    f"""SELECT query_id, CAST(rank AS INTEGER) AS rank, label, dst FROM (
    SELECT r.query_id, i.label, {_l2('i.vec', 'e.vec')} AS dst,
        row_number() OVER (PARTITION BY r.query_id ORDER BY {_l2('i.vec', 'e.vec')} ASC NULLS LAST, i.key ASC NULLS FIRST) AS rank
    FROM req r JOIN emb e ON e.txt = r.prompt
    JOIN idx i ON i.space = CASE WHEN r.target = 'rmes' THEN 'article_emb' WHEN r.target = 'mtg' THEN 'card_emb'
                                 ELSE 'definition_emb' END
) WHERE rank <= 5""",
    _STACKED_SQL,
)

SEARCH_EVERY_INDEX_SQL = _with_prompts(
    f"""SELECT query_id, index_name, CAST(rank AS INTEGER) AS rank, key, label, dst FROM (
    SELECT r.query_id, i.space AS index_name, i.key, i.label, {_l2('i.vec', 'e.vec')} AS dst,
        row_number() OVER (PARTITION BY r.query_id, i.space
                           ORDER BY {_l2('i.vec', 'e.vec')} ASC NULLS LAST, i.key ASC NULLS FIRST) AS rank
    FROM req r JOIN emb e ON e.txt = r.prompt CROSS JOIN idx i
) WHERE rank <= 5""",
    _STACKED_SQL,
)

SEARCH_WORDS_SQL = _with_prompts(
    f"""SELECT query_id, CAST(rank AS INTEGER) AS rank, word, language, dst FROM (
    SELECT r.query_id, w.word, w.language, {_l2('w.embedding', 'e.vec')} AS dst,
        row_number() OVER (PARTITION BY r.query_id
                           ORDER BY {_l2('w.embedding', 'e.vec')} ASC NULLS LAST, w.word ASC NULLS FIRST) AS rank
    FROM req r JOIN emb e ON e.txt = r.prompt CROSS JOIN word_emb w
) WHERE rank <= 5"""
)


def _card_search_sql(vector: str) -> str:
    return _with_prompts(
        f"""SELECT query_id, CAST(rank AS INTEGER) AS rank, uuid, name, text, dst FROM (
    SELECT r.query_id, coalesce(r.k, 5) AS k, c.uuid, c.name, c.text, {_l2('c.vec', 'e.vec')} AS dst,
        row_number() OVER (PARTITION BY r.query_id ORDER BY {_l2('c.vec', 'e.vec')} ASC NULLS LAST, c.uuid ASC NULLS FIRST) AS rank
    FROM req r JOIN emb e ON e.txt = r.prompt CROSS JOIN cand c
) WHERE rank <= k""",
        f"""cand AS (
    SELECT e.uuid, c.name, c.text, e.{vector} AS vec FROM card_emb e
    JOIN (SELECT DISTINCT lower(uuid) AS uuid, name, text FROM cards) c ON c.uuid = e.uuid)""",
    )


SEARCH_CARDS_BASE_SQL = _card_search_sql("base_embedding")
SEARCH_CARDS_FULL_SQL = _card_search_sql("full_embedding")

_NEAREST_ARTICLE_SQL = f"""hop1 AS (
    SELECT query_id, pageid, embedding FROM (
        SELECT r.query_id, a.pageid, a.embedding,
            row_number() OVER (PARTITION BY r.query_id ORDER BY {_l2('a.embedding', 'e.vec')} ASC, a.pageid ASC NULLS FIRST) AS rn
        FROM req r JOIN emb e ON e.txt = r.prompt CROSS JOIN article_emb a WHERE a.embedding IS NOT NULL
    ) WHERE rn = 1)"""

NEAREST_ARTICLE_PER_PROMPT_SQL = _with_prompts("SELECT query_id, pageid, embedding FROM hop1", _NEAREST_ARTICLE_SQL)

SEARCH_TWO_HOP_SQL = _with_prompts(
    f"""SELECT query_id, pageid, target, CAST(rank AS INTEGER) AS rank, word, language, dst FROM (
    SELECT h.query_id, h.pageid, w.target, w.word, w.language, {_l2('w.embedding', 'h.embedding')} AS dst,
        row_number() OVER (PARTITION BY h.query_id, w.target
                           ORDER BY {_l2('w.embedding', 'h.embedding')} ASC NULLS LAST, w.word ASC NULLS FIRST) AS rank
    FROM hop1 h CROSS JOIN (
        SELECT 'word' AS target, word, language, embedding FROM word_emb
        UNION ALL SELECT 'definition', word, language, embedding FROM definition_emb) w
) WHERE rank <= 10""",
    _NEAREST_ARTICLE_SQL,
)

EMBED_PROMPTS_SQL = _with_prompts("SELECT r.query_id, e.vec AS embedding FROM req r JOIN emb e ON e.txt = r.prompt")

_ARTICLE_TOP5 = f"""SELECT r.query_id, a.pageid, {_l2('a.embedding', 'e.vec')} AS dst,
        row_number() OVER (PARTITION BY r.query_id ORDER BY {_l2('a.embedding', 'e.vec')} ASC NULLS LAST, a.pageid ASC NULLS FIRST) AS rank
    FROM req r JOIN emb e ON e.txt = r.prompt CROSS JOIN article_emb a"""

ARTICLE_SEARCH_SQL = _with_prompts(
    f"SELECT query_id, CAST(rank AS INTEGER) AS rank, pageid, dst FROM ({_ARTICLE_TOP5}) WHERE rank <= 5"
)

LABEL_ARTICLE_RESULTS_SQL = _with_prompts(
    f"""SELECT query_id, CAST(rank AS INTEGER) AS rank, pageid, '{ARTICLE_LINK_PREFIX}' || pageid AS link,
    CASE WHEN dst IS NOT NULL THEN '(' || printf('%.3f', dst) || ') ' || pageid END AS label, dst
FROM ({_ARTICLE_TOP5} WHERE r.target = 'rmes') WHERE rank <= 5"""
)


def _near_each_article_sql(table: str) -> str:
    return f"""SELECT pageid, CAST(rank AS INTEGER) AS rank, word, language, dst FROM (
    SELECT a.pageid, w.word, w.language, {_l2('w.embedding', 'a.embedding')} AS dst,
        row_number() OVER (PARTITION BY a.pageid
                           ORDER BY {_l2('w.embedding', 'a.embedding')} ASC NULLS LAST, w.word ASC NULLS FIRST) AS rank
    FROM article_emb a CROSS JOIN {table} w WHERE a.embedding IS NOT NULL
) WHERE rank <= 10"""


WORDS_NEAR_EACH_ARTICLE_SQL = _near_each_article_sql("word_emb")
DEFINITIONS_NEAR_EACH_ARTICLE_SQL = _near_each_article_sql("definition_emb")

NEAREST_DEFINITION_PER_WORD_SQL = f"""SELECT fr_word, en_word, dst FROM (
    SELECT f.word AS fr_word, d.word AS en_word, {_l2('d.embedding', 'f.embedding')} AS dst,
        row_number() OVER (PARTITION BY f.word ORDER BY {_l2('d.embedding', 'f.embedding')} ASC, d.word ASC NULLS FIRST) AS rn
    FROM word_emb f CROSS JOIN definition_emb d WHERE f.embedding IS NOT NULL AND d.embedding IS NOT NULL
) WHERE rn = 1"""

RELATED_DEFINITIONS_SQL = f"""SELECT word, CAST(rank AS INTEGER) AS rank, related, dst FROM (
    SELECT a.word, b.word AS related, {_l2('b.embedding', 'a.embedding')} AS dst,
        row_number() OVER (PARTITION BY a.word ORDER BY {_l2('b.embedding', 'a.embedding')} ASC, b.word ASC NULLS FIRST) AS rank
    FROM definition_emb a JOIN definition_emb b ON a.word <> b.word
    WHERE a.embedding IS NOT NULL AND b.embedding IS NOT NULL
) WHERE rank <= 5"""


def prompt_popularity(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` prompt texts asked by the most distinct requests, a ranking used to pre-embed hot prompts.

    Repeated deliveries of a request count once; ties go to the smaller text.
    """
    requests = distinct_requests(read_table(spark, data_dir, "search_prompts", ["query_id", "prompt", "asked_at"]))
    counts = requests.groupBy("prompt").agg(
        F.count(F.lit(1)).alias("requests"), F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked")
    )
    order = Window.orderBy(F.desc("requests"), F.asc("prompt"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("rank", "prompt", "requests", "first_asked", "last_asked")


def card_ranking_agreement(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Per request, how far the short-prompt and long-prompt card rankings agree.

    Both searches return the request's k nearest printings; ``shared`` counts
    the printings both return and ``jaccard`` is shared over their union.  It
    tells which prompt template separates cards better for real requests.
    """
    base = search_cards_base(spark, data_dir, embedder).select("query_id", "uuid").withColumn("_b", F.lit(1))
    full = search_cards_full(spark, data_dir, embedder).select("query_id", "uuid").withColumn("_f", F.lit(1))
    both = base.join(full, ["query_id", "uuid"], "full_outer")
    return both.groupBy("query_id").agg(
        F.count("_b").alias("base_rows"),
        F.count("_f").alias("full_rows"),
        F.count(F.when(F.col("_b").isNotNull() & F.col("_f").isNotNull(), 1)).alias("shared"),
    ).withColumn("jaccard", F.col("shared") / (F.col("base_rows") + F.col("full_rows") - F.col("shared")))


PROMPT_POPULARITY_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, prompt, requests, first_asked, last_asked FROM (
    SELECT prompt, count(*) AS requests, min(asked_at) AS first_asked, max(asked_at) AS last_asked,
        row_number() OVER (ORDER BY count(*) DESC, prompt ASC) AS rank
    FROM (SELECT DISTINCT ON (query_id) query_id, prompt, asked_at FROM search_prompts WHERE prompt IS NOT NULL ORDER BY query_id)
    GROUP BY prompt
) WHERE rank <= 20
"""

CARD_RANKING_AGREEMENT_SQL = (
    "WITH base AS ("
    + SEARCH_CARDS_BASE_SQL
    + "), full_ AS ("
    + SEARCH_CARDS_FULL_SQL
    + """)
SELECT query_id, count(b_uuid) AS base_rows, count(f_uuid) AS full_rows,
    count(*) FILTER (WHERE b_uuid IS NOT NULL AND f_uuid IS NOT NULL) AS shared,
    count(*) FILTER (WHERE b_uuid IS NOT NULL AND f_uuid IS NOT NULL)
        / CAST(count(b_uuid) + count(f_uuid) - count(*) FILTER (WHERE b_uuid IS NOT NULL AND f_uuid IS NOT NULL) AS DOUBLE) AS jaccard
FROM (SELECT coalesce(b.query_id, f.query_id) AS query_id, b.uuid AS b_uuid, f.uuid AS f_uuid
      FROM base b FULL OUTER JOIN full_ f ON b.query_id = f.query_id AND b.uuid = f.uuid)
GROUP BY query_id
"""
)
