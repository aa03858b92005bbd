"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles overlap by at least a
given share of their union.  Candidates come from hash tables.  A table's key
joins one entry of a first small collection of minhash groups with one entry of
a second, so ``TABLES`` x ``TABLES`` keys of 2 x ``ROWS`` minhashes need only
2 x ``TABLES`` x ``ROWS`` minhashes.  Every link is then confirmed on the full
sets; what the result reports are components of confirmed links.

Copies with equal sets collapse to one representative before the tables.
Documents that share table keys form a cluster, and clusters are compared in
chunks of bounded size around the cluster's first document.  Documents that are
connected already are not compared again, so a large group of copies costs about
one comparison each, and never all pairs.

NULL and empty texts, or texts without words, have an empty set and are linked
with nothing.  In the report of groups, rows without an id are not compared, and
rows that repeat an id count as one document whose links are pooled.  Where
copies are left out, every row is a document of its own.  An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vectorlane.llm.common import mark_members, python_ready, read_table, stage, wrapped
from vectorlane.llm.shingles import mixed, shingle_set
from vectorlane.operators.components import connected_components

#: Size of each collection and minhashes per entry: at 80 % overlap all tables together miss 4 links in 10,000.
TABLES, ROWS = 12, 3

#: Documents of a cluster that one task compares, and shingles of theirs on average.
CHUNK, CHUNK_SHINGLES = 500, 5_000_000

LINKS = "src long, dst long"


def sketch_batches(shingle_words: int):
    """A function that turns (id, text) batches into set sizes, set fingerprints and minhash groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, 2 * TABLES * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            n = batch.num_rows
            sizes, marks = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            groups = np.zeros((n, 2 * TABLES), np.uint64)
            for row, text in enumerate(batch.column(1)):
                found = shingle_set(text.as_py(), shingle_words)
                if not len(found):
                    continue
                sizes[row] = len(found)
                marks[row] = found.sum(), np.bitwise_xor.reduce(mixed(found))
                least = np.array([(found * seed).min() for seed in seeds]).reshape(2 * TABLES, ROWS)
                key = np.arange(2 * TABLES, dtype=np.uint64)
                for i in range(ROWS):
                    key = mixed(key ^ least[:, i])
                groups[row] = key
            flat = pa.array(groups.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array(marks[:, 0].view(np.int64)),
                    pa.array(marks[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * TABLES * n + 1, 2 * TABLES, dtype=np.int32)), flat),
                ],
                ["id", "n_shingles", "mark_a", "mark_b", "groups"],
            )

    return run


def overlaps(x: np.ndarray, others: list[np.ndarray], share: int) -> np.ndarray:
    """Which of the other sets share at least ``share`` per cent of the union with ``x``."""
    lengths = np.array([len(other) for other in others])
    values = np.concatenate(others)
    spot = np.minimum(np.searchsorted(x, values), len(x) - 1)
    common = np.add.reduceat((x[spot] == values).astype(np.int64), np.cumsum(lengths) - lengths)
    return 100 * common >= share * (lengths + len(x) - common)


def link_chunk(shingle_words: int, share: int):
    """A function that connects rows (id, root, asks, seeks, text) and returns links (src, dst) between their roots.

    Rows of one root are connected already.  Each row that asks meets those that
    seek and are not connected to it yet, so no link between two groups is
    missed.  What it reaches is asked next: a group of copies is joined by its
    first rows, and the others find nothing left to compare.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, root = table["id"].to_numpy(), table["root"].to_numpy().copy()
        asks, seeks = (table[name].to_numpy(zero_copy_only=False) for name in ("asks", "seeks"))
        sets = [shingle_set(text.as_py(), shingle_words) for text in table["text"]]
        size = np.array([len(s) for s in sets])
        order = np.lexsort((ids, root))[::-1]
        links, waiting, asked = [], list(order[asks[order]]), np.zeros(len(ids), bool)
        while waiting:
            x = waiting.pop()
            if asked[x]:
                continue
            asked[x] = True
            alike = (100 * size >= share * size[x]) & (100 * size[x] >= share * size)
            near = np.flatnonzero(seeks & ~asked & (root != root[x]) & alike & (size > 0))
            if not len(near):
                continue
            found = near[overlaps(sets[x], [sets[y] for y in near], share)]
            joined = np.unique(root[found])
            links += [(root[x], other) for other in joined]
            root[np.isin(root, joined)] = root[x]
            waiting += list(found[asks[found]])
        src, dst = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return run


def table_keys(heads: DataFrame) -> DataFrame:
    """``(id, key)``: each entry of a document's first collection with each of its second.

    Entries that no other document has can't be part of a shared key and are
    left out before the pairs are formed, which spares nearly all of them.
    """
    entries = heads.select("id", F.posexplode("groups").alias("place", "entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry")
    first, second = (F.collect_list(F.when(side, F.col("entry"))) for side in (F.col("place") < TABLES, F.col("place") >= TABLES))
    both = entries.join(shared, "entry").groupBy("id").agg(first.alias("first"), second.alias("second"))
    pairs = F.transform("first", lambda x: F.transform("second", lambda y: F.xxhash64(x, y)))
    return both.select("id", F.explode(F.flatten(pairs)).alias("key"))


def shared_key_links(keys: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that join all documents of each key.

    A document meets the smallest id of each of its keys.  It is linked to the
    smallest of these only, and the others are linked to that one as well, so a
    large group gives about one link a document.
    """
    least = keys.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").select("key", "least")
    met = keys.join(least, "key").groupBy("id").agg(F.collect_set("least").alias("met"))
    ends = F.explode(F.array_union("met", F.array("id")))
    return met.select(F.array_min("met").alias("src"), ends.alias("dst")).where("src <> dst").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, share: int = 80) -> DataFrame:
    """``(id, n_shingles, component)`` for every row; the component is its smallest id, or NULL without an id."""
    python_ready(docs)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = stage(
        texts.mapInArrow(sketch_batches(shingle_words), "id long, n_shingles long, mark_a long, mark_b long, groups array<long>"),
        "sketches",
    )
    same = ["n_shingles", "mark_a", "mark_b"]
    usable = sketches.where("id IS NOT NULL AND n_shingles > 0")
    # Groups of equal sets: any of their sketches will do, and their smallest id stands for them.
    heads = stage(usable.groupBy(*same).agg(F.min(F.struct("id", "groups")).alias("head")).select(*same, "head.*"), "heads")
    near = shared_key_links(stage(table_keys(heads), "table-keys"))
    clusters = stage(connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("cluster")), "clusters")

    most = F.greatest(F.count("*") / CHUNK, F.sum("n_shingles") / CHUNK_SHINGLES)
    sizes = clusters.join(heads, "id").groupBy("cluster").agg(F.ceil(most).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    placed = clusters.join(sizes, "cluster").withColumn("chunk", chunk)
    # Ids may repeat with different texts; every text of an id takes part.  Texts outside all clusters are not moved.
    wanted = mark_members(texts, "id", clusters).where("may_be_member").drop("may_be_member")
    members = stage(wanted.join(placed, "id"), "members")
    link = link_chunk(shingle_words, share)
    head = F.col("id") == F.col("cluster")
    everywhere = F.when(head, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    links = stage(
        members.select("id", F.col("id").alias("root"), F.lit(True).alias("asks"), F.lit(True).alias("seeks"), "text", "cluster", F.explode(everywhere).alias("chunk"))
        .groupBy("cluster", "chunk")
        .applyInArrow(lambda t: link(t), LINKS),
        "links",
    )
    large = members.where("chunks > 1")
    if not large.isEmpty():
        links = links.unionByName(links_between_chunks(large, links, link))
    same_set = usable.join(heads.select(*same, F.col("id").alias("src")), same).select("src", F.col("id").alias("dst")).where("src <> dst")
    groups = connected_components(links.unionByName(same_set))
    return sketches.select("id", "n_shingles").join(
        groups.select(F.col("node").alias("id"), "component"), "id", "left"
    ).withColumn("component", F.coalesce("component", "id"))


def links_between_chunks(members: DataFrame, links: DataFrame, link) -> DataFrame:
    """Links between chunks of a cluster, for documents that their own chunk could not connect to the cluster's first one."""
    joined = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("root"))
    marked = members.join(joined, "id", "left").withColumn("root", F.coalesce("root", "id"))
    open_rows = F.col("root") != F.col("cluster")
    blocks = stage(marked.where(open_rows).groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("blocks")), "open-blocks")
    both = marked.join(blocks, "cluster")
    block = F.pmod(F.xxhash64("id", F.lit("open")), F.col("blocks")).cast("int")
    every_block, every_chunk = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("blocks", "chunks"))
    # All rows of a chunk, open ones included, ask each block of open documents.
    role = lambda asks: (F.lit(asks).alias("asks"), F.lit(not asks).alias("seeks"))
    seekers = both.where(open_rows).select("id", "root", *role(False), "text", "cluster", block.alias("block"), F.explode(every_chunk).alias("chunk"))
    asking = both.select("id", "root", *role(True), "text", "cluster", F.explode(every_block).alias("block"), "chunk")
    return seekers.unionByName(asking).groupBy("cluster", "block", "chunk").applyInArrow(lambda t: link(t), LINKS)


def keep_first_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, share: int = 80) -> DataFrame:
    """One document of each group of near copies, with the columns it came with: the one of the smallest id, if any has one."""
    # Stored, so that the numbers stay the same whenever they are read.
    rows = stage(wrapped(docs, row=F.monotonically_increasing_id()), "numbered-documents")
    found = stage(near_duplicates(rows.select("row", F.col("doc")[text].alias("text")), "row", "text", shingle_words, share).select("id", "component"), "copy-groups")
    number = F.col("doc")[key].cast("long")
    places = rows.select(F.col("row").alias("id"), F.struct(number.isNull().alias("none"), number.alias("number"), "row").alias("place"))
    firsts = found.join(places, "id").groupBy("component").agg(F.min("place").alias("first")).select(F.col("first.row").alias("id"))
    copies = stage(found.join(firsts, "id", "left_anti").select(F.col("id").alias("row")), "copies")
    marked = mark_members(rows, "row", copies)
    kept = marked.where("may_be_member").join(copies, "row", "left_anti")
    return marked.where("NOT may_be_member").unionByName(kept).select("doc.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its near-duplicate group by four-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), shingle_words=4)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )
