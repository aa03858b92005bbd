"""The merged trees of many tasks equal one plain tree over all conversations."""

import hashlib
import random

import pytest

from vectorlane.llm import prefix_tree as tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, name string"


def plain_tree(rows):
    said = [(k, tuple((t and t[0] or "", t and t[1] or "") for t in turns or [])) for k, turns in rows if k is not None]
    members = {}
    for k, turns in said:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(k)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        ends = sorted(k for k, turns in said if turns == node)
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(map(leaf, below)),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def made_up_conversations(count):
    # Invented turns: few different ones, so that beginnings are shared, and one conversation that a third repeats.
    rng = random.Random(count)
    turn = lambda: rng.choice([("user", "hi"), ("user", "hé!"), ("assistant", "well"), ("user", None), (None, "x"), None])
    rows = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for i in range(count)]
    rows += [(count + i, [("user", "hi"), ("assistant", "again"), ("user", "and again")]) for i in range(count // 2)]
    return rows + [(3 * count, None), (None, [("user", "hi")])]


@pytest.mark.parametrize("count, tasks", [(60, 1), (60, 7), (90, 40), (4, 3)])
def test_equals_plain_tree(spark, count, tasks):
    rows = made_up_conversations(count)
    conversations = spark.createDataFrame([(k, turns, "x") for k, turns in rows], SCHEMA).repartition(3)
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = sorted((tuple(r) for r in tree.prefix_tree(conversations).collect()), key=str)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == plain_tree(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    silent = spark.createDataFrame([(2, [], ""), (1, None, "")], SCHEMA)
    assert [r[:7] for r in tree.prefix_tree(silent).collect()] == [(1, 0, None, 2, 0, 1, 0)]
    assert tree.prefix_tree(silent.limit(0)).count() == 0
