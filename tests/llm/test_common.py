"""Shared helpers: the bit table never misses a member, and only recorded folders are deleted."""

import os
import time

import numpy as np

from vectorlane.llm import common


def test_bit_table_misses_no_member_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 100 = 7, NULL, id) AS id", "'own' AS _bits")
    members = spark.range(0, 20_000, 40)
    marked = common.mark_members(rows, "id", members)
    assert marked.columns == ["id", "_bits", "may_be_member"]
    found = {r.id for r in marked.where("may_be_member").collect()}
    assert found >= {i for i in range(0, 20_000, 40)} and len(found) < 3000
    assert common.mark_members(rows, "id", members.limit(0)).where("may_be_member").count() == 0


def test_only_recorded_folders_are_deleted(spark):
    folders = []
    outer = common.stage(spark.range(3), "outer")
    with common.recorded_stages(folders):
        common.stage(spark.range(4), "inner")
    inner = folders[0].removeprefix("file:")
    assert os.path.exists(inner)
    common.drop_stages(spark, folders)
    assert not folders and not os.path.exists(inner) and outer.count() == 3


def test_bit_table_misses_no_hash(spark):
    hashes = [0, -1, 5, 2**63 - 1, -(2**63), 1 << 40]
    bits = common.hash_bits(spark.createDataFrame([(h,) for h in hashes], "h long"))
    assert common.may_hold(bits, np.array(hashes).view(np.uint64)).all()
    assert not common.may_hold(bits, np.array([1 << 50, 1 << 62], np.uint64)).any()


def test_staged_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = shuffled()
    staged = common.stage(spark.range(1000).repartition(3, "id"), "shuffled")
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
    assert staged.count() == 1000
