"""From raw documents to token ids: five stages, each written and read again before the next one starts.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept.  The first four return the columns they got; the last one adds the
token ids.  A stage's result may read tables that the stage has staged, so the next
stage deletes them.  For this reason one process runs one pipeline at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from vectorlane.llm import bpe, decontaminate, near_duplicates, quality, sentence_spans
from vectorlane.llm.common import drop_stages, read_table, recorded_stages, stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Folders that the latest stage has staged its intermediate tables in.
_STAGED: list[str] = []


def after_cleaning(function: Stage) -> Stage:
    """The stage, which first deletes the intermediate tables of the one before it."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_stages(spark, _STAGED)
        with recorded_stages(_STAGED):
            return function(spark, docs, sf_dir)

    return run_stage


@after_cleaning
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return quality.keep_good(docs)


@after_cleaning
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_duplicates.keep_first_copies(docs)


@after_cleaning
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of a text that an earlier document holds already."""
    return sentence_spans.remove_repeats(docs).select(*docs.columns)


@after_cleaning
def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that share a passage with the benchmark."""
    return decontaminate.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


@after_cleaning
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_leaked),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; only the last one's result stays stored."""
    docs = read_table(spark, sf_dir, "documents")
    before: list[str] = []
    for name, function in STAGES:
        written: list[str] = []
        with recorded_stages(written):
            docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
        drop_stages(spark, before)
        before = written
    drop_stages(spark, _STAGED)
    return docs
