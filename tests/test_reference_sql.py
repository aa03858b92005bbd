"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from vectorlane.plans import  indexing, search
from vectorlane.sources.parquet import READ_ARTICLES_SQL, read_articles

TABLES = ["en_dictionary", "fr_lexicon", "articles", "cards", "card_emb", "word_emb", "definition_emb", "article_emb", "search_prompts", "card_emb_prompts", "prompt_arrivals"]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_reload_matches_reference_sql(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    got = rows_of(indexing.reload_all_indexes(spark, folder, workdir).collect())
    assert got == rows_of(duckdb_rows(folder, indexing.RELOAD_ALL_INDEXES_SQL))


def test_card_search_without_broadcasts(spark, data_root):
    # On a large index the keys of cards without a catalogue row are too many to broadcast.
    folder = os.path.join(data_root, "odd")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = rows_of(search.search_cards_base(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == rows_of(duckdb_rows(folder, search.SEARCH_CARDS_BASE_SQL))
