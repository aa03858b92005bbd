"""Incremental loads of the four index tables from their corpora.

Every load follows the same plan: read only the needed columns, filter, keep
one candidate per key (first in file order, or the representative printing),
drop keys already stored, render the prompt, embed, validate and append.
Stored rows are never changed, a rerun adds nothing, and nothing is embedded
for a key that is stored or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.functions.embedding import default_embedder, embed_columns
from vectorlane.functions.prompts import (
    ARTICLE_PROMPT,
    CARD_BASE_PROMPT,
    CARD_FULL_PROMPT,
    DEFINITION_PROMPT,
    WORD_PROMPT,
    render,
)
from vectorlane.operators.prepare import (
    anti_join_pending,
    card_representatives,
    filter_lemmas,
    filter_pos,
    filter_usable_text,
    first_per_key,
    tag_language,
)
from vectorlane.session import fresh_dir
from vectorlane.sources.parquet import read_table
from vectorlane.store.spec import ARTICLE_EMB, CARD_EMB, DEFINITION_EMB, SPECS, WORD_EMB, varchar
from vectorlane.store.tables import claim_embedder, commit_rows, read_stored, reset_tables, table_location


def pending_definitions(dictionary: DataFrame, stored: DataFrame) -> DataFrame:
    """New nouns with their first definition and prompt, not yet in the definition index."""
    nouns = filter_pos(dictionary).select(
        varchar(F.col("word"), DEFINITION_EMB.max_lengths["word"]).alias("key"),
        "word",
        F.coalesce(F.col("definition"), F.lit("")).alias("definition"),
        "line_no",
    )
    first = first_per_key(nouns, "key", "line_no", ["word", "definition"])
    new = anti_join_pending(first, stored.withColumnRenamed("word", "key"), "key")
    return new.select(F.col("key").alias("stored_word"), render(DEFINITION_PROMPT, new).alias("prompt"))


def pending_words(lexicon: DataFrame, stored: DataFrame) -> DataFrame:
    """New singular-noun lemmas, first row in file order, not yet in the word index."""
    nouns = filter_lemmas(lexicon).select(
        varchar(F.col("lemme"), WORD_EMB.max_lengths["word"]).alias("key"), F.col("lemme").alias("word"), "row_no"
    )
    first = first_per_key(nouns, "key", "row_no", ["word"])
    new = anti_join_pending(first, stored.withColumnRenamed("word", "key"), "key")
    return new.select(F.col("key").alias("stored_word"), render(WORD_PROMPT, new).alias("prompt"))


def pending_articles(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """New article ids with the content of their first row that has content."""
    present = articles.where(F.col("content").isNotNull()).select(
        F.col("id").alias("pageid"), "content", "row_no"
    )
    first = first_per_key(present, "pageid", "row_no", ["content"])
    new = anti_join_pending(first, stored, "pageid")
    return new.select("pageid", render(ARTICLE_PROMPT, new).alias("prompt"))


def pending_cards(cards: DataFrame, stored: DataFrame) -> DataFrame:
    """One representative printing per card name not yet indexed, with both prompts.

    Names compare exactly and a NULL name matches a stored NULL name.  The
    representative is chosen among all usable printings before the anti join,
    so the heavy names are reduced to one row each before any shuffle.
    """
    reps = card_representatives(cards)
    new = anti_join_pending(reps, stored, "name", null_safe=True)
    return new.select(
        "uuid",
        "name",
        render(CARD_BASE_PROMPT, new).alias("base_prompt"),
        render(CARD_FULL_PROMPT, new).alias("full_prompt"),
    )


def load_definitions(
    spark: SparkSession, dictionary: DataFrame, index_path: str, embedder=None, chunk_rows: int | None = None,
    on_chunk_committed: Callable[[int, int], None] | None = None,
) -> int:
    """Append one vector per new English noun, from ``word: first definition``."""
    embedder = embedder or default_embedder()
    claim_embedder(spark, index_path, DEFINITION_EMB, embedder)
    new = pending_definitions(dictionary, read_stored(spark, index_path, DEFINITION_EMB))
    rows = tag_language(new, "en").select(F.col("stored_word").alias("word"), "language", "prompt")
    embed = lambda part: embed_columns(part, {"embedding": "prompt"}, embedder)
    return commit_rows(rows, index_path, DEFINITION_EMB, embed, chunk_rows=chunk_rows, on_chunk_committed=on_chunk_committed)


def load_words(spark: SparkSession, lexicon: DataFrame, index_path: str, embedder=None) -> int:
    """Append one vector per new French singular-noun lemma."""
    embedder = embedder or default_embedder()
    claim_embedder(spark, index_path, WORD_EMB, embedder)
    new = pending_words(lexicon, read_stored(spark, index_path, WORD_EMB))
    rows = tag_language(new, "fr").select(F.col("stored_word").alias("word"), "language", "prompt")
    return commit_rows(rows, index_path, WORD_EMB, lambda part: embed_columns(part, {"embedding": "prompt"}, embedder))


def load_articles(spark: SparkSession, articles: DataFrame, index_path: str, embedder=None) -> int:
    """Append one vector per new article id, from its whole content."""
    embedder = embedder or default_embedder()
    claim_embedder(spark, index_path, ARTICLE_EMB, embedder)
    new = pending_articles(articles, read_stored(spark, index_path, ARTICLE_EMB))
    return commit_rows(new, index_path, ARTICLE_EMB, lambda part: embed_columns(part, {"embedding": "prompt"}, embedder))


def load_cards(
    spark: SparkSession, cards: DataFrame, index_path: str, embedder=None, chunk_rows: int | None = None,
    on_chunk_committed: Callable[[int, int], None] | None = None,
) -> int:
    """Append one row per new card name: representative uuid, short- and long-prompt vectors.

    Fails, storing nothing, on a malformed uuid, a name over 800 characters,
    or a uuid that is NULL, repeated or already stored.
    """
    embedder = embedder or default_embedder()
    claim_embedder(spark, index_path, CARD_EMB, embedder)
    stored = read_stored(spark, index_path, CARD_EMB)
    new = pending_cards(cards, stored)
    prompts = {"base_embedding": "base_prompt", "full_embedding": "full_prompt"}
    return commit_rows(
        new, index_path, CARD_EMB, lambda part: embed_columns(part, prompts, embedder), strict_key=True, stored=stored, chunk_rows=chunk_rows,
        on_chunk_committed=on_chunk_committed,
    )


# Corpus columns each load reads.
CORPUS_COLUMNS = {
    "en_dictionary": ["line_no", "word", "pos", "definition"],
    "fr_lexicon": ["row_no", "lemme", "cgram", "nombre"],
    "articles": ["id", "row_no", "content"],
    "cards": ["uuid", "name", "language", "type", "manaCost", "manaValue", "text"],
}


def index_definitions(spark: SparkSession, data_dir: str, index_path: str, embedder=None) -> DataFrame:
    """Load new nouns from ``data_dir``'s dictionary into the index at ``index_path``; return the index."""
    load_definitions(spark, read_table(spark, data_dir, "en_dictionary", CORPUS_COLUMNS["en_dictionary"]), index_path, embedder)
    return read_stored(spark, index_path, DEFINITION_EMB)


def index_words(spark: SparkSession, data_dir: str, index_path: str, embedder=None) -> DataFrame:
    """Load new lemmas from ``data_dir``'s lexicon into the index at ``index_path``; return the index."""
    load_words(spark, read_table(spark, data_dir, "fr_lexicon", CORPUS_COLUMNS["fr_lexicon"]), index_path, embedder)
    return read_stored(spark, index_path, WORD_EMB)


def index_articles(spark: SparkSession, data_dir: str, index_path: str, embedder=None) -> DataFrame:
    """Load new articles from ``data_dir`` into the index at ``index_path``; return the index."""
    load_articles(spark, read_table(spark, data_dir, "articles", CORPUS_COLUMNS["articles"]), index_path, embedder)
    return read_stored(spark, index_path, ARTICLE_EMB)


def index_cards(spark: SparkSession, data_dir: str, index_path: str, embedder=None) -> DataFrame:
    """Load new card names from ``data_dir``'s catalogue into the index at ``index_path``; return the index."""
    load_cards(spark, read_table(spark, data_dir, "cards", CORPUS_COLUMNS["cards"]), index_path, embedder)
    return read_stored(spark, index_path, CARD_EMB)


def load_all(spark: SparkSession, data_dir: str, index_root: str, embedder=None) -> None:
    """Run the four loads against the index tables under ``index_root``."""
    index_definitions(spark, data_dir, table_location(index_root, "definition_emb"), embedder)
    index_words(spark, data_dir, table_location(index_root, "word_emb"), embedder)
    index_articles(spark, data_dir, table_location(index_root, "article_emb"), embedder)
    index_cards(spark, data_dir, table_location(index_root, "card_emb"), embedder)


def stored_vectors(spark: SparkSession, index_root: str) -> DataFrame:
    """Every stored vector of the four tables as ``(table_name, key, vector_name, vector)``."""
    out = None
    for name, spec in SPECS.items():
        table = read_stored(spark, table_location(index_root, name), spec)
        for v in spec.vector_columns:
            part = table.where(F.col(v).isNotNull()).select(
                F.lit(name).alias("table_name"), F.col(spec.key).alias("key"), F.lit(v).alias("vector_name"),
                F.col(v).alias("vector"),
            )
            out = part if out is None else out.unionByName(part)
    return out


def reload_all_indexes(spark: SparkSession, data_dir: str, index_root: str | None = None, embedder=None) -> DataFrame:
    """Empty all four index tables and reload each from its corpus; return every stored vector.

    Without ``index_root`` the rebuild goes to a fresh folder under the
    session's checkpoint folder.
    """
    index_root = index_root or fresh_dir(spark, "indexes")
    reset_tables(spark, index_root, "all")
    load_all(spark, data_dir, index_root, embedder)
    return stored_vectors(spark, index_root)


def render_card_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short and long prompts of every pending card representative, as the card load embeds them."""
    cards = read_table(spark, data_dir, "cards", CORPUS_COLUMNS["cards"])
    stored = read_table(spark, data_dir, "card_emb", ["name"])
    return pending_cards(cards, stored)


def count_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index, how many rows its next load would embed and store."""
    parts = [
        ("definition_emb", pending_definitions(
            read_table(spark, data_dir, "en_dictionary", CORPUS_COLUMNS["en_dictionary"]),
            read_table(spark, data_dir, "definition_emb", ["word"]))),
        ("word_emb", pending_words(
            read_table(spark, data_dir, "fr_lexicon", CORPUS_COLUMNS["fr_lexicon"]),
            read_table(spark, data_dir, "word_emb", ["word"]))),
        ("article_emb", pending_articles(
            read_table(spark, data_dir, "articles", CORPUS_COLUMNS["articles"]),
            read_table(spark, data_dir, "article_emb", ["pageid"]))),
        ("card_emb", card_representatives(read_table(spark, data_dir, "cards", CORPUS_COLUMNS["cards"]))
            .select("name").transform(lambda r: anti_join_pending(r, read_table(spark, data_dir, "card_emb", ["name"]), "name", null_safe=True))),
    ]
    out = None
    for name, df in parts:
        row = df.groupBy().count().select(F.lit(name).alias("index_name"), F.col("count").alias("pending"))
        out = row if out is None else out.unionByName(row)
    return out


def pending_card_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card names the next load would index, with their number of usable printings."""
    usable = filter_usable_text(read_table(spark, data_dir, "cards", ["name", "language", "text"]))
    per_name = usable.groupBy("name").agg(F.count(F.lit(1)).alias("printings"))
    return anti_join_pending(per_name, read_table(spark, data_dir, "card_emb", ["name"]), "name", null_safe=True)


# Reference SQL (DuckDB dialect) for the read-only planning queries above.

PENDING_CARD_NAMES_SQL = """
SELECT name, count(*) AS printings FROM cards c
WHERE language = 'English' AND text IS NOT NULL AND length(text) > 0
  AND NOT EXISTS (SELECT 1 FROM card_emb e WHERE e.name IS NOT DISTINCT FROM c.name)
GROUP BY name
"""

COUNT_PENDING_PER_INDEX_SQL = """
SELECT 'definition_emb' AS index_name, count(DISTINCT word) AS pending FROM en_dictionary d
WHERE pos = 'n.' AND word IS NOT NULL AND NOT EXISTS (SELECT 1 FROM definition_emb e WHERE e.word = d.word)
UNION ALL
SELECT 'word_emb', count(DISTINCT lemme) FROM fr_lexicon l
WHERE cgram = 'NOM' AND nombre = 's' AND NOT EXISTS (SELECT 1 FROM word_emb e WHERE e.word = l.lemme)
UNION ALL
SELECT 'article_emb', count(DISTINCT id) FROM articles a
WHERE content IS NOT NULL AND NOT EXISTS (SELECT 1 FROM article_emb e WHERE e.pageid = a.id)
UNION ALL
SELECT 'card_emb', count(*) FROM (
    SELECT DISTINCT name FROM cards c
    WHERE language = 'English' AND text IS NOT NULL AND length(text) > 0
      AND NOT EXISTS (SELECT 1 FROM card_emb e WHERE e.name IS NOT DISTINCT FROM c.name)
)
"""

RENDER_CARD_PROMPTS_SQL = """
WITH reps AS (
    SELECT * FROM (
        SELECT name, lower(uuid) AS uuid, type, manaCost, manaValue, text,
               row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, lower(uuid)) AS rn
        FROM cards WHERE language = 'English' AND text IS NOT NULL AND length(text) > 0
    ) WHERE rn = 1
), pending AS (
    SELECT * FROM reps r WHERE NOT EXISTS (SELECT 1 FROM card_emb e WHERE e.name IS NOT DISTINCT FROM r.name)
)
SELECT uuid, name,
    '[' || coalesce(name, 'None') || '] ' || coalesce(text, 'None') AS base_prompt,
    chr(10) || repeat(' ', 16) || 'The tabletop card game Magic: The Gathering by Wizards of the Coast has a card with the name "'
        || coalesce(name, 'None') || '".' || chr(10)
        || repeat(' ', 16) || 'This card has type "' || coalesce(type, 'None') || '" and costs ' || coalesce(manaCost, 'None')
        || ' to play (total mana cost: ' || coalesce(CAST(manaValue AS VARCHAR), 'None') || ').' || chr(10)
        || repeat(' ', 16) || 'It has the following description: ' || coalesce(text, 'None') AS full_prompt
FROM pending
"""


def _embedded(prompts_sql: str, body: str, name: str = "emb") -> str:
    from vectorlane.functions.embedding import hashing_embedding_sql

    return hashing_embedding_sql(prompts_sql, name) + body


_NEW_DEFINITIONS_SQL = """new_definitions AS (
    SELECT word, word || ': ' || coalesce(definition, '') AS prompt FROM (
        SELECT word, definition, row_number() OVER (PARTITION BY word ORDER BY line_no) AS rn
        FROM en_dictionary WHERE pos = 'n.' AND word IS NOT NULL
    ) f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM {stored} d WHERE d.word = f.word))"""

_NEW_WORDS_SQL = """new_words AS (
    SELECT word, word AS prompt FROM (
        SELECT lemme AS word, row_number() OVER (PARTITION BY lemme ORDER BY row_no) AS rn
        FROM fr_lexicon WHERE cgram = 'NOM' AND nombre = 's'
    ) f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM {stored} d WHERE d.word = f.word))"""

_NEW_ARTICLES_SQL = """new_articles AS (
    SELECT pageid, content AS prompt FROM (
        SELECT id AS pageid, content, row_number() OVER (PARTITION BY id ORDER BY row_no) AS rn
        FROM articles WHERE content IS NOT NULL
    ) f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM {stored} d WHERE d.pageid = f.pageid))"""

_NEW_CARDS_SQL = """new_cards AS (
    SELECT uuid, name,
        '[' || coalesce(name, 'None') || '] ' || coalesce(text, 'None') AS base_prompt,
        chr(10) || repeat(' ', 16) || 'The tabletop card game Magic: The Gathering by Wizards of the Coast has a card with the name "'
            || coalesce(name, 'None') || '".' || chr(10)
            || repeat(' ', 16) || 'This card has type "' || coalesce(type, 'None') || '" and costs ' || coalesce(manaCost, 'None')
            || ' to play (total mana cost: ' || coalesce(CAST(manaValue AS VARCHAR), 'None') || ').' || chr(10)
            || repeat(' ', 16) || 'It has the following description: ' || coalesce(text, 'None') AS full_prompt
    FROM (
        SELECT name, lower(uuid) AS uuid, type, manaCost, manaValue, text,
               row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, lower(uuid)) AS rn
        FROM cards WHERE language = 'English' AND text IS NOT NULL AND length(text) > 0
    ) r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM {stored} e WHERE e.name IS NOT DISTINCT FROM r.name))"""

_CARD_PROMPTS = "SELECT base_prompt FROM new_cards UNION ALL SELECT full_prompt FROM new_cards"

INDEX_DEFINITIONS_SQL = "WITH " + _NEW_DEFINITIONS_SQL.format(stored="definition_emb") + ",\n" + _embedded(
    "SELECT prompt FROM new_definitions",
    """
SELECT word, language, embedding FROM definition_emb
UNION ALL SELECT n.word, 'en', e.vec FROM new_definitions n JOIN emb e ON e.txt = n.prompt""",
)

INDEX_WORDS_SQL = "WITH " + _NEW_WORDS_SQL.format(stored="word_emb") + ",\n" + _embedded(
    "SELECT prompt FROM new_words",
    """
SELECT word, language, embedding FROM word_emb
UNION ALL SELECT n.word, 'fr', e.vec FROM new_words n JOIN emb e ON e.txt = n.prompt""",
)

INDEX_ARTICLES_SQL = "WITH " + _NEW_ARTICLES_SQL.format(stored="article_emb") + ",\n" + _embedded(
    "SELECT prompt FROM new_articles",
    """
SELECT pageid, embedding FROM article_emb
UNION ALL SELECT n.pageid, e.vec FROM new_articles n JOIN emb e ON e.txt = n.prompt""",
)

INDEX_CARDS_SQL = "WITH " + _NEW_CARDS_SQL.format(stored="card_emb") + ",\n" + _embedded(
    _CARD_PROMPTS,
    """
SELECT uuid, name, base_embedding, full_embedding FROM card_emb
UNION ALL SELECT n.uuid, n.name, b.vec, f.vec FROM new_cards n
    JOIN emb b ON b.txt = n.base_prompt JOIN emb f ON f.txt = n.full_prompt""",
)

_EMPTY = {
    "definition_emb": "(SELECT NULL::VARCHAR AS word WHERE false)",
    "word_emb": "(SELECT NULL::VARCHAR AS word WHERE false)",
    "article_emb": "(SELECT NULL::VARCHAR AS pageid WHERE false)",
    "card_emb": "(SELECT NULL::VARCHAR AS name WHERE false)",
}

RELOAD_ALL_INDEXES_SQL = (
    "WITH "
    + ",\n".join(
        [
            _NEW_DEFINITIONS_SQL.format(stored=_EMPTY["definition_emb"]),
            _NEW_WORDS_SQL.format(stored=_EMPTY["word_emb"]),
            _NEW_ARTICLES_SQL.format(stored=_EMPTY["article_emb"]),
            _NEW_CARDS_SQL.format(stored=_EMPTY["card_emb"]),
        ]
    )
    + ",\n"
    + _embedded(
        "SELECT prompt FROM new_definitions UNION ALL SELECT prompt FROM new_words"
        " UNION ALL SELECT prompt FROM new_articles UNION ALL " + _CARD_PROMPTS,
        """
SELECT 'definition_emb' AS table_name, n.word AS key, 'embedding' AS vector_name, e.vec AS vector
    FROM new_definitions n JOIN emb e ON e.txt = n.prompt
UNION ALL SELECT 'word_emb', n.word, 'embedding', e.vec FROM new_words n JOIN emb e ON e.txt = n.prompt
UNION ALL SELECT 'article_emb', n.pageid, 'embedding', e.vec FROM new_articles n JOIN emb e ON e.txt = n.prompt
UNION ALL SELECT 'card_emb', n.uuid, 'base_embedding', e.vec FROM new_cards n JOIN emb e ON e.txt = n.base_prompt
UNION ALL SELECT 'card_emb', n.uuid, 'full_embedding', e.vec FROM new_cards n JOIN emb e ON e.txt = n.full_prompt""",
    )
)

# Every card name's representative with its prompts (new_cards), and the vectors of all prompts (emb).
CARD_PROMPTS_SQL = "WITH " + _NEW_CARDS_SQL.format(stored=_EMPTY["card_emb"]) + ",\n" + _embedded(_CARD_PROMPTS, "")

# All rows that a full rebuild stores (loaded), and the vectors of their prompts and of all logged prompts (emb).
LOADED_INDEXES_SQL = (
    "WITH "
    + ",\n".join(
        sql.format(stored=_EMPTY[name])
        for sql, name in (
            (_NEW_DEFINITIONS_SQL, "definition_emb"), (_NEW_WORDS_SQL, "word_emb"), (_NEW_ARTICLES_SQL, "article_emb"), (_NEW_CARDS_SQL, "card_emb"),
        )
    )
    + """,
loaded AS (
    SELECT 'definition_emb' AS index_name, word AS key, word AS label, prompt FROM new_definitions
    UNION ALL SELECT 'word_emb', word, word, prompt FROM new_words
    UNION ALL SELECT 'article_emb', pageid, pageid, prompt FROM new_articles
    UNION ALL SELECT 'card_emb', uuid, name, base_prompt FROM new_cards),
"""
    + _embedded("SELECT prompt FROM loaded UNION ALL SELECT prompt FROM search_prompts", "")
)
