"""Quality rules as a short-circuit cascade.

Each rule rejects a document on one measure of its text.  A bounded sample
tells what a rule costs and how much it rejects; the cascade then asks the rule
with the most rejections per second first, and a document that one rule has
rejected is never looked at by the rest.  The order only changes how fast a
verdict comes, never the verdict.

NULL and empty texts have no words and are rejected as too short.  Repeated
rows are judged alike, each on its own.  An input column named like one of the
measures or like ``kept`` is replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vectorlane.llm.common import let, read_table, words_of

#: Markup and table characters that running prose hardly uses.
SYMBOLS = r"[#*$%&|<>]"

#: Rows that the cost and selectivity of a rule are estimated on.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function from a measure's name to its column and returns the condition for rejection."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


#: A text this bad is never kept, whatever else speaks for it.
BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)

RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m("n_symbols") > 10 * m("n_words")),
    Rule("duplicate_lines", lambda m: 100 * m("n_dup_lines") > 50 * m("n_lines")),
    Rule("shouting", lambda m: 100 * m("n_shouts") > 10 * m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words"))),
)


def equal_windows(starts: Column, window: Callable[[Column], Column], mask: Column) -> Column:
    """Those ``starts`` whose window has the hash of another start's window.

    A window's hash and, in the bits of ``mask``, its position share one long,
    so that a plain sort of longs brings equal windows together.
    """
    packed = F.transform(starts, lambda p: window(p).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(p.cast("long")))
    return let(
        F.sort_array(packed),
        lambda s: F.flatten(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.get(s, i).bitwiseOR(mask) >= F.get(s, i + 1)),
                lambda i: F.array(F.get(s, i).bitwiseAND(mask).cast("int"), F.get(s, i + 1).bitwiseAND(mask).cast("int")),
            )
        ),
    )


def repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice."""
    return let(words, bound_repeat_words)


def bound_repeat_words(words: Column) -> Column:
    """The count of :func:`repeat_words` over words that are evaluated already.

    Equal hashes are found first.  As they share their bits with positions, a
    second hash over the windows found drops those that only seemed equal.
    """
    bits = F.ceil(F.log2(F.size(words) + F.lit(1.0)))
    mask = (F.pow(F.lit(2.0), bits) - 1).cast("long")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    seem = let(hashed, lambda h: let(mask, lambda m: equal_windows(
        starts, lambda p: F.xxhash64(F.get(h, p), F.get(h, p + 1), F.get(h, p + 2)), m
    )))
    are = let(F.array_distinct(seem), lambda found: let(mask, lambda m: F.when(F.size(found) > 0, equal_windows(
        found, lambda p: F.xxhash64(F.lit("again"), F.get(words, p), F.get(words, p + 1), F.get(words, p + 2)), m
    ))))
    spread = F.flatten(F.transform(F.array_distinct(are), lambda p: F.array(p, p + 1, p + 2)))
    return F.when(F.size(words) > 3, F.coalesce(F.size(F.array_distinct(spread)), F.lit(0))).otherwise(0).cast("long")


def measures(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    """The measures that rules may use, from a text, its words and its lines with a word."""
    whole = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeat_words(words),
        "n_shouts": ((F.length(whole) - F.length(F.replace(whole, F.lit("!!"), F.lit("")))) / 2).cast("long"),
    }


def with_parts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the words and the lines with a word, once for all measures."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    return docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], measure: Callable[[str], Column], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample, best first.

    ``docs`` has the words and lines of :func:`with_parts`.  Every rule runs
    twice and the second run counts, as the first also compiles it.
    """
    rows = docs.count()
    sample = docs.sample(min(1.0, sample_rows / max(rows, 1)), seed=7).limit(2 * sample_rows).persist()
    try:
        sample.count()
        worth = {}
        for rule in rules:
            for _ in range(2):
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(rule.rejects(measure))).first()[0]
                worth[rule.name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(rules: list[Rule], measure: Callable[[str], Column]) -> Column:
    """The first rule of the cascade that rejects a document, or NULL; later rules are not evaluated then."""
    verdict = F.when(F.coalesce(rules[0].rejects(measure), F.lit(False)), rules[0].name)
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.rejects(measure), F.lit(False)), rule.name)
    return verdict


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with the columns they came with."""
    parts = with_parts(docs, text)
    columns = measures(F.col(text), F.col("_words"), F.col("_lines"))
    ordered = order_rules(parts, rules, columns.__getitem__)
    return parts.where(first_rejection(ordered, columns.__getitem__).isNull()).select(*docs.columns)


def grade(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with all its measures, ``base_failed`` and ``kept``."""
    parts = with_parts(docs, text)
    columns = measures(F.col(text), F.col("_words"), F.col("_lines"))
    ordered = order_rules(parts, rules, columns.__getitem__)
    measured = parts.withColumns(columns).drop("_words", "_lines")
    base = F.lit(False)
    for rule in BASE_RULES:
        base = base | rule.rejects(F.col)
    return measured.withColumns({"base_failed": base, "kept": first_rejection(ordered, F.col).isNull() & ~base})


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return grade(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
