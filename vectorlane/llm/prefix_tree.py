"""The tree of shared conversation beginnings, and what encoding each beginning only once would save.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it.  Conversations are sorted by their turns and dealt to tasks by range,
so that those with a common beginning lie side by side.  Each task numbers the turns
it sees, keeps its conversations in a ternary search tree over these numbers, filled
from the middle outwards so that it stays balanced, and walks the tree once to add up
members, leaves and savings.

Only nodes on the way to a task's first or last conversation can reach into another
task.  Their figures are merged afterwards, and what both sides of a border have
counted is taken off again.  So one conversation that is repeated very often, or one
very common first turn, spreads over many tasks.

A conversation without turns is a member of the root alone.  NULL turns, roles and
texts count as empty.  Conversations without an id are left out, and those that repeat
an id count each time.  An empty table gives an empty result.  Other columns than key
and turns are not carried along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from vectorlane.llm.common import python_ready, stage

#: Bytes that stand for a turn.
WIDTH = 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"

#: Nodes that may reach into other tasks also have a name, and the ids that end there in place of their digest.
SHARD = NODE + ", shard long, name binary, parent_name binary, ends string, first_path binary, last_path binary, lengths array<int>"

MERGE = "name binary, n_children long, n_leaves long, saved_tokens long"


def middle_first(count: int) -> Iterator[int]:
    """All numbers below ``count``, the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def names(path: bytes) -> list[bytes]:
    """A name for each beginning of a path, the empty one first."""
    digest = hashlib.sha256()
    found = [digest.digest()]
    for at in range(0, len(path), WIDTH):
        digest.update(path[at : at + WIDTH])
        found.append(digest.digest())
    return found


class TernaryTree:
    """Turn sequences; node 0 is the root, and 0 as a link means that there is none."""

    def __init__(self):
        self.turn, self.less, self.more, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.length, self.ends = [0], [0], [0], [[]]

    def add(self, turns: list[int], lengths: list[int], ids: list[int]) -> list[int]:
        """Insert a sequence that ``ids`` end with; return its nodes from the root on."""
        passed = [0]
        for turn, length in zip(turns, lengths):
            links, at = self.down, passed[-1]
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.less if turn < self.turn[at] else self.more
            if not links[at]:
                links[at] = len(self.turn)
                for column, value in (
                    (self.turn, turn), (self.less, 0), (self.more, 0), (self.down, 0),
                    (self.parent, passed[-1]), (self.depth, len(passed)), (self.length, length), (self.ends, []),
                ):
                    column.append(value)
            passed.append(links[at])
        self.ends[passed[-1]] = ids
        return passed

    def figures(self) -> dict[str, list[int]]:
        """Smallest member, members, children, leaves and savings of every node."""
        count = len(self.turn)
        least = [min(ids, default=None) for ids in self.ends]
        members = [len(ids) for ids in self.ends]
        children, leaves, saved = [0] * count, [0] * count, [0] * count
        # Parents are older than their children, so going backwards every subtree is complete before its top is read.
        for node in range(count - 1, -1, -1):
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * self.length[node]
            if node:
                top = self.parent[node]
                least[top] = least[node] if least[top] is None else min(least[top], least[node])
                members[top] += members[node]
                children[top] += 1
                leaves[top] += leaves[node]
                saved[top] += saved[node]
        return {"conv_id": least, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}


def joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of one task's conversations, which come as (id, path, lengths) in order of path and id."""
    ids, paths, lengths = [], [], []
    for batch in batches:
        for key, path, sizes in zip(*(column.to_pylist() for column in batch.columns)):
            if not paths or paths[-1] != path:
                ids.append([])
                paths.append(path)
                lengths.append(sizes)
            ids[-1].append(key)
    if not paths:
        return
    numbers = np.unique(np.frombuffer(b"".join(paths), f"S{WIDTH}"), return_inverse=True)[1]
    ends = np.cumsum([len(path) // WIDTH for path in paths])
    tree, edges = TernaryTree(), {}
    for i in middle_first(len(paths)):
        turns = numbers[ends[i] - len(paths[i]) // WIDTH : ends[i]].tolist()
        passed = tree.add(turns, lengths[i], ids[i])
        if i in (0, len(paths) - 1):
            edges |= zip(passed, names(paths[i]))
    figures = tree.figures()
    shard, count = TaskContext.get().partitionId(), len(tree.turn)
    inner = [node not in edges for node in range(count)]
    columns = figures | {
        "depth": tree.depth,
        "parent_conv_id": [figures["conv_id"][top] if top not in edges else None for top in tree.parent],
        "ends_sha256": [hashlib.sha256(joined(e).encode()).hexdigest() if i else None for e, i in zip(tree.ends, inner)],
        "shard": [shard] * count,
        "name": [edges.get(node) for node in range(count)],
        "parent_name": [edges.get(top) if node else None for node, top in enumerate(tree.parent)],
        "ends": [None if i else joined(e) for e, i in zip(tree.ends, inner)],
        # The root is always such a node; it carries the borders.
        "first_path": [paths[0]] + [None] * (count - 1),
        "last_path": [paths[-1]] + [None] * (count - 1),
        "lengths": [lengths[-1]] + [None] * (count - 1),
    }
    table = pa.table({
        name: pa.array(columns[name], ARROW[kind]) for name, kind in (field.split(" ") for field in SHARD.split(", "))
    })
    yield from table.to_batches(max_chunksize=10_000)


ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}


def counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that lie on both sides of a border, given as (last path, its lengths, next first path)."""
    for batch in batches:
        for last, lengths, following in zip(*(column.to_pylist() for column in batch.columns)):
            shared = 0
            while last[shared * WIDTH : (shared + 1) * WIDTH] == following[shared * WIDTH : (shared + 1) * WIDTH] != b"":
                shared += 1
            # The saving grows with every member but the first, and each side has left one out.
            saved = np.cumsum([0, *lengths[:shared][::-1]])[::-1]
            saved[1:] = saved[:-1].copy()
            whole = len(last) == shared * WIDTH
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names(last[: shared * WIDTH]), pa.binary()),
                    pa.array([-1] * shared + [0], pa.int64()),
                    pa.array([-int(whole)] * (shared + 1), pa.int64()),
                    pa.array(saved, pa.int64()),
                ],
                ["name", "n_children", "n_leaves", "saved_tokens"],
            )


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per name of the ids that end there, given in order as (name, ends)."""
    current, digest = None, None
    for batch in batches:
        done = []
        for name, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if name != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, empty = name, hashlib.sha256(), True
            if ends:
                digest.update(ends.encode() if empty else b"," + ends.encode())
                empty = False
        yield digests_batch(done)
    if current is not None:
        yield digests_batch([(current, digest.hexdigest())])


def digests_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    found, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])


def prefix_tree(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the tree; ``turns`` is an array of structs with ``role`` and ``text``.

    ``conv_id`` is the node's smallest member and names it together with its
    ``depth``.  ``saved_tokens`` counts, over the node's subtree, the code points of
    turns that all members but one could take over.  ``ends_sha256`` is the digest of
    the ids, in order and joined by commas, of the members that end here.
    """
    python_ready(conversations)
    role, text = (lambda turn, field=field: F.coalesce(turn[field], F.lit("")) for field in ("role", "text"))
    # The role's length keeps a role and a text apart from another pair with the same characters.
    digest = lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    said = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    paths = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"),
        F.unhex(F.array_join(F.transform(said, digest), "")).alias("path"),
        F.transform(said, lambda t: F.length(text(t))).alias("lengths"),
    )
    grown = stage(paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(grow, SHARD), "grown-trees")

    parts = grown.where("name IS NOT NULL")
    # One row per task, so this window stays small.
    following = F.lead("first_path").over(Window.orderBy("shard"))
    borders = grown.where("first_path IS NOT NULL").select("last_path", "lengths", following.alias("next")).where("next IS NOT NULL")
    figures = ["n_children", "n_leaves", "saved_tokens"]
    added = borders.mapInArrow(counted_twice, MERGE).withColumns({c: F.lit(None).cast("long") for c in ("conv_id", "depth", "n_convs")})
    digests = parts.select("name", "shard", "ends").repartition("name").sortWithinPartitions("name", "shard").select("name", "ends")
    merged = stage(
        parts.select("name", "conv_id", "depth", "n_convs", *figures)
        .unionByName(added)
        .groupBy("name")
        .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), *[F.sum(c).alias(c) for c in figures])
        .join(digests.mapInArrow(digest_ends, "name binary, ends_sha256 string"), "name"),
        "merged-nodes",
    )

    # Each task's nodes look for their parents among its own, so the root's many children don't meet in one place.
    tops = parts.select("shard", "name").join(merged.select("name", F.col("conv_id").alias("top")), "name")
    tops = tops.select("shard", F.col("name").alias("parent_name"), "top")
    inner = grown.where("name IS NULL")
    columns = [field.split(" ")[0] for field in NODE.split(", ")]
    settled = inner.where("parent_name IS NULL").select(*columns)
    below = inner.where("parent_name IS NOT NULL").join(tops, ["shard", "parent_name"]).withColumn("parent_conv_id", F.col("top")).select(*columns)
    parents = parts.groupBy("name").agg(F.first("parent_name", ignorenulls=True).alias("parent_name"))
    above = merged.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    shared = merged.join(parents, "name").join(above, "parent_name", "left").select(*columns)
    return settled.unionByName(below).unionByName(shared)
