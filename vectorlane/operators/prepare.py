"""Filters, deduplication and representative-row selection for the corpora.

All "first wins" and "best row per group" choices are aggregations with an
explicit ordering (``min_by`` over a struct), never ``dropDuplicates`` or a
sort followed by ``first``, whose choice Spark does not guarantee.  Being
ordinary aggregates, they are combined map-side, so a group holding a large
share of the rows costs one partial row per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Load rules of the four corpora: the dictionary part of speech that marks a
# noun, the lexicon category and number of a singular noun, the card language.
NOUN_POS = "n."
LEMMA_CATEGORY = "NOM"
LEMMA_NUMBER = "s"
CARD_LANGUAGE = "English"

UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def filter_pos(dictionary: DataFrame, pos: str = NOUN_POS) -> DataFrame:
    """Dictionary lines whose part of speech is exactly ``pos`` and whose word is set."""
    return dictionary.where((F.col("pos") == pos) & F.col("word").isNotNull())


def filter_lemmas(lexicon: DataFrame, category: str = LEMMA_CATEGORY, number: str = LEMMA_NUMBER) -> DataFrame:
    """Lexicon forms of the given category and number; NULL never matches."""
    return lexicon.where((F.col("cgram") == category) & (F.col("nombre") == number))


def filter_usable_text(cards: DataFrame, language: str = CARD_LANGUAGE) -> DataFrame:
    """Rows in ``language`` with text of at least one character (a single space passes)."""
    return cards.where((F.col("language") == language) & F.col("text").isNotNull() & (F.length("text") > 0))


def tag_language(df: DataFrame, code: str) -> DataFrame:
    """Add a constant ``language`` column."""
    return df.withColumn("language", F.lit(code))


def first_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Per non-NULL ``key``, the ``columns`` of the row with the smallest ``order``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(picked.alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns if c != key])
    )


def best_row_per_group(df: DataFrame, group: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per ``group`` (NULL is one group), all ``columns`` from the one row that sorts first by ``order``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order))
    return df.groupBy(group).agg(picked.alias("_best")).select(group, *[F.col(f"_best.{c}").alias(c) for c in columns])


def card_representatives(cards: DataFrame) -> DataFrame:
    """Per card name, the usable printing with the longest text, ties to the smallest lower-cased uuid.

    Filtering happens before grouping, and every attribute comes from the one
    chosen row, so a NULL cost stays NULL.  The uuid is returned lower-cased.
    """
    usable = filter_usable_text(cards).withColumn("uuid", F.lower("uuid"))
    order = [-F.length("text"), F.col("uuid")]
    return best_row_per_group(usable, "name", order, ["uuid", "type", "manaCost", "manaValue", "text"])


def anti_join_pending(corpus: DataFrame, index: DataFrame, on: str, null_safe: bool = False) -> DataFrame:
    """Rows of ``corpus`` whose ``on`` value is not stored in ``index``.

    With ``null_safe`` a NULL value matches a stored NULL, so a rerun after a
    load that stored a NULL name adds nothing.
    """
    stored = index.select(F.col(on).alias("_stored")).distinct()
    cond = corpus[on].eqNullSafe(stored["_stored"]) if null_safe else corpus[on] == stored["_stored"]
    return corpus.join(stored, cond, "left_anti")


def first_definitions(dictionary: DataFrame) -> DataFrame:
    """The first noun definition of every word in file order; a NULL definition reads as ''."""
    nouns = filter_pos(dictionary).withColumn("definition", F.coalesce(F.col("definition"), F.lit("")))
    return first_per_key(nouns, "word", "line_no", ["definition", "line_no"])


def first_lemmas(lexicon: DataFrame) -> DataFrame:
    """Every singular-noun lemma once, from its first row in file order."""
    nouns = filter_lemmas(lexicon).withColumnRenamed("lemme", "word")
    return first_per_key(nouns, "word", "row_no", ["row_no"])
