"""Shards equal a greedy pass over single groups at the smallest capacity that works."""

import random
import zlib

import pytest

from vectorlane.llm import sharding


def smallest_capacity(sizes, shards):
    """The best capacity by trying every one from the bottom."""
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, need, held = (low + high) // 2, 1, 0
        for s in sizes:
            if held + s > middle:
                need, held = need + 1, 0
            held += s
        low, high = (low, middle) if need <= shards else (middle + 1, high)
    return low


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_capacity_is_the_smallest_and_groups_stay_whole(spark, shards):
    rng = random.Random(shards)
    texts = ["w" * rng.randint(0, 900) + str(rng.randint(0, 150)) for _ in range(600)] + ["hot text " * 40] * 300 + [None, "", None]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, slot string")
    rows = sharding.assign_shards(docs, shards).collect()
    assert len(rows) == len(texts)
    place = {r.text or "": r.shard for r in rows}
    assert all(place[r.text or ""] == r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    order = {r.t: r.h for r in docs.selectExpr("coalesce(text, '') t", "xxhash64(coalesce(text, '')) h").collect()}
    groups = {}
    for r in rows:
        groups[order[r.text or ""]] = groups.get(order[r.text or ""], 0) + r.size
    load = [0] * shards
    for r in rows:
        load[r.shard] += r.size
    assert max(load) == smallest_capacity([groups[h] for h in sorted(groups)], shards)


def loads(rows, shards):
    load = [0] * shards
    for r in rows:
        load[r.shard] += r.size
    return load


@pytest.mark.parametrize("copies", [70, 200, 600])
def test_a_large_group_leaves_the_other_shards_even(spark, copies):
    # A text that takes an eighth to a half of all rows, each in a group of its own otherwise.
    texts = ["the same words"] * copies + [f"other text {i:03}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    load = loads(sharding.assign_shards(docs, 16).collect(), 16)
    others = sorted(load)[: 15 if copies * 15 > sum(load) / 16 else 16]
    assert max(others) - min(others) <= 4 * 15


def test_no_shard_stays_empty_while_groups_remain(spark):
    # One more group than shards: two of them must share, the others must not.
    docs = spark.createDataFrame([(i, f"text {i:02}") for i in range(17)], "doc_id long, text string")
    assert sorted(loads(sharding.assign_shards(docs, 16).collect(), 16)) == [8] * 15 + [16]


def test_cuts_among_very_many_stretches(spark):
    # Far more shards than an expression could nest.
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    load = loads(sharding.assign_shards(docs, 3000).select("shard", "size").collect(), 3000)
    assert min(load) > 0 and max(load) < 2 * sum(load) / 3000


def test_empty_and_tiny_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(empty, 4).count() == 0
    one = spark.createDataFrame([(1, "é")], "doc_id long, text string")
    row = sharding.assign_shards(one, 4).first()
    assert (row.size, row.shard, row.slot) == (3, 0, 0)
    assert zlib.crc32(b"") == 0
