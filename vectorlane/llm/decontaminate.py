"""Benchmark decontamination by winnowing.

A document word is hit if it lies in ten consecutive words that also stand in a
benchmark item.  An item of fewer words counts as a whole.

Documents and items are fingerprinted alike: of every ``WINDOW`` neighbouring
``GRAM``-word hashes only the smallest is kept.  Two texts that share ten words
in a row share such a window and therefore its smallest hash, so a join on
fingerprints misses no shared passage.  Each fingerprint found is then extended
to all ten-word windows around it, and these are compared as text, which leaves
no false hit.  Items shorter than ten words are fingerprinted whole.

NULL and empty texts have no words and are clean; an item without words matches
nothing.  Results belong to a text: equal texts get equal results, so repeated
rows and repeated ids need no care.  Extra columns are ignored or, where
documents are returned, kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vectorlane.llm.common import broadcast_if_small, let, read_table, stage, wrapped

#: Words that must agree in a row.
SHARED = 10

#: Words per hash, and neighbouring hashes of which the smallest is kept.
GRAM = 6
WINDOW = SHARED - GRAM + 1

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def gram(hashes: Column, start: Column, length: int) -> Column:
    """Hash of ``length`` words from ``start``; other lengths never give the same value by design."""
    return F.xxhash64(F.lit(length), *[F.get(hashes, start + i) for i in range(length)])


def starts(hashes: Column, length: int) -> Column:
    """Every position at which ``length`` words begin."""
    return F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, short: list[int]) -> Column:
    """The winnowed hashes of a text, and all hashes of the lengths in ``short``."""

    def winnowed(hashes: Column) -> Column:
        grams = F.transform(starts(hashes, GRAM), lambda p: gram(hashes, p, GRAM))
        smallest = lambda g: F.transform(starts(hashes, SHARED), lambda p: F.least(*[F.get(g, p + i) for i in range(WINDOW)]))
        return let(grams, lambda g: F.array_distinct(smallest(g)))

    def whole(hashes: Column) -> Column:
        return F.array_distinct(F.concat(winnowed(hashes), *[F.transform(starts(hashes, n), lambda p: gram(hashes, p, n)) for n in short]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), whole if short else winnowed)


def windows_around(words: Column, found: Column, short: list[int]) -> Column:
    """The windows of a document that hold one of the ``found`` fingerprints, as (start, length, text)."""

    def of(hashes: Column, length: int, before: int, window: int) -> Column:
        at = F.filter(starts(hashes, length), lambda p: F.array_contains(found, gram(hashes, p, length)))
        return F.transform(
            F.array_distinct(F.flatten(F.transform(at, lambda p: F.sequence(F.greatest(p - before, F.lit(0)), p)))),
            lambda p: F.struct(p.alias("start"), F.lit(window).alias("length")),
        )

    def all_of(hashes: Column) -> Column:
        return F.concat(of(hashes, GRAM, SHARED - GRAM, SHARED), *[of(hashes, n, 0, n) for n in short])

    spans = let(F.transform(words, lambda w: F.xxhash64(w)), all_of)
    return F.filter(spans, lambda s: s["start"] + s["length"] <= F.size(words))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """One row for each distinct text that shares words with the benchmark.

    Columns: ``text_key`` (MD5 of the text), ``hits`` (positions of the words
    hit) and ``items`` (items with a window in the text).
    """
    items = benchmark.select(F.col(item).alias("item"), plain_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(SHARED))
    short = sorted(r[0] for r in items.where(F.size("words") < SHARED).select(F.size("words")).distinct().collect())
    at = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at")
    windows = stage(
        items.select("item", "words", size.alias("length"), at)
        .groupBy(F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("window"))
        .agg(F.collect_set("item").alias("window_items")),
        "benchmark-windows",
    )
    # Of an item shorter than the window, only the hash of all its words is looked for.
    own = F.when(F.size("words") >= SHARED, fingerprints(F.col("words"), []))
    for n in short:
        own = own.when(F.size("words") == n, let(F.transform("words", lambda w: F.xxhash64(w)), lambda h: F.array(gram(h, F.lit(0), n))))
    prints = stage(items.select(F.explode(own).alias("print")).distinct(), "benchmark-prints")

    keyed = docs.select(F.col(text).alias("text"), F.md5(F.col(text).cast("binary")).alias("text_key")).where(F.col("text") != "")
    found = stage(
        keyed.select("text_key", F.explode(fingerprints(plain_words(F.col("text")), short)).alias("print"))
        .join(broadcast_if_small(prints, 16), "print", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("print").alias("found")),
        "shared-prints",
    )
    candidates = keyed.join(broadcast_if_small(found, 200), "text_key").dropDuplicates(["text_key"])
    spans = F.explode(let(plain_words(F.col("text")), lambda w: F.transform(
        windows_around(w, F.col("found"), short),
        lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"), F.array_join(F.slice(w, s["start"] + 1, s["length"]), " ").alias("window")),
    )))
    hit = (
        candidates.select("text_key", spans.alias("span"))
        .select("text_key", "span.*")
        .join(broadcast_if_small(windows, 200), "window")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("window_items").alias("items"))
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return hit.select("text_key", F.array_sort(F.array_distinct(covered)).alias("hits"), F.array_distinct(F.flatten("items")).alias("items"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents that share no passage with the benchmark, with the columns they came with.

    A passage is ``SHARED`` hit words in a row, or a shorter text hit as a whole.
    An item of fewer words, such as a one-word answer, also stands in clean
    documents and is no passage by itself; it counts together with hits beside it.
    """
    in_a_row = F.exists(F.transform("hits", lambda at, i: F.get("hits", i + SHARED - 1) == at + SHARED - 1), lambda x: F.coalesce(x, F.lit(False)))
    found = find_leaks(docs, benchmark, text, item).select("text_key", F.size("hits").alias("_n_hit"), in_a_row.alias("_passage"))
    leaks = stage(found.where(F.col("_passage") | (F.col("_n_hit") < SHARED)), "leaks")
    marked = wrapped(docs, _key=F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")), _n_words=F.regexp_count(text, F.lit(WORD)))
    leaked = (F.col("_key") == F.col("text_key")) & (F.col("_passage") | (F.col("_n_hit") == F.col("_n_words")))
    return marked.join(broadcast_if_small(leaks, 64), leaked, "left_anti").select("doc.*")


def report_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "text_key",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",").alias("listed"),
    )
    judged = docs.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"),
    ).join(broadcast_if_small(stage(leaks, "leak-report"), 200), "text_key", "left")
    return judged.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("listed", F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
