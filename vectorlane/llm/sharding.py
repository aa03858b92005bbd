"""Even shards by a minimax contiguous partition.

Documents with equal texts form a group that is never cut.  Groups larger than an
even share stand first and fill a shard each; the others follow in the order of a
64-bit hash of their text, and each further shard takes a contiguous stretch of
them.  The shards' capacity is the smallest for which a greedy pass, filling one
shard after the other, needs no more shards than there are.  Within that capacity
the cuts lie where each shard takes an even share of what is left.

The greedy pass runs on sums over stretches of the hash order, never on single
groups: where it cannot tell yet on which side of a cut a stretch falls, only
that stretch is summed up again in finer pieces.  What reaches the driver is
bounded by the number of shards and pieces, not by the data.

NULL texts count as empty.  Repeated rows are rows of their own and take a slot
each.  An empty table gives an empty result.  An input column named like one of
the added columns is replaced.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from vectorlane.llm.common import read_table, stage

#: Each refinement cuts a stretch of the hash order into 2**BITS pieces.
BITS = 10

#: A stretch is summed up again in finer pieces while it holds more than this part of a shard.
FINEST = 32

#: Rows that are numbered together in one task.
ROWS_PER_BUCKET = 100_000

#: Hashes are shifted to start at 0, so that stretches are plain ranges of integers.
HALF = 1 << 63


class Stretches:
    """Byte sums over neighbouring stretches ``[start, start + width)`` of the hash order."""

    def __init__(self, sums: dict[int, tuple[int, int, int]]):
        self.starts = sorted(sums)
        self.widths = [sums[s][0] for s in self.starts]
        self.single = [sums[s][2] == 1 or sums[s][0] == 1 for s in self.starts]
        self.ends = []
        total = 0
        for s in self.starts:
            total += sums[s][1]
            self.ends.append(total)
        self.total = total

    def fill(self, capacity: int, shards: int) -> tuple[bool | None, list[int], set[int]]:
        """Whether ``shards`` of this capacity suffice, the indexes at which shards begin, and stretches too coarse to tell.

        ``low`` and ``high`` bound how many bytes the shards so far can hold.
        """
        low = high = 0
        cuts, coarse = [], set()
        for _ in range(shards):
            first = bisect_right(self.ends, low + capacity)
            last = bisect_right(self.ends, high + capacity)
            for i in range(first, min(last + 1, len(self.ends))):
                if not self.single[i]:
                    coarse.add(i)
            low = self.ends[first - 1] if first else 0
            high = (
                min(high + capacity, self.total)
                if last < len(self.ends) and not self.single[last]
                else (self.ends[last - 1] if last else 0)
            )
            cuts.append(first)
        if low >= self.total:
            return True, cuts, coarse
        return (False if high < self.total else None), cuts, coarse

    def spread(self, capacity: int, shards: int) -> list[int]:
        """The indexes at which shards begin if each takes an even share of the rest, but never more than ``capacity``."""
        before, last = [0, *self.ends], len(self.ends)
        # From these stretches on, the rest fits into 0, 1, ... shards.
        fits = [last]
        for _ in range(shards - 1):
            fits.append(bisect_left(before, before[fits[-1]] - capacity))
        cuts = [0]
        for left in range(shards - 1, 0, -1):
            at = cuts[-1]
            goal = before[at] + (self.total - before[at]) / (left + 1)
            stop = bisect_left(before, goal)
            if goal - before[stop - 1] < before[stop] - goal:
                stop -= 1
            most = bisect_right(before, before[at] + capacity) - 1
            cuts.append(min(max(stop, at + 1, fits[left]), most, max(last - left, at + 1)))
        return cuts


def large_groups(groups: DataFrame, shards: int) -> list[int]:
    """The hashes of groups that exceed an even share of what the larger ones leave."""
    rest = groups.agg(F.sum("bytes")).first()[0] or 0
    found = []
    for row in groups.orderBy(F.desc("bytes"), "place").limit(shards - 1).collect():
        if row.bytes * (shards - len(found)) <= rest:
            break
        found.append(row.place)
        rest -= row.bytes
    return found


def even_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The hashes at which shards 1, 2, ... begin; ``groups`` has one row (``place``, ``bytes``) per group."""

    def summed(starts: list[int], parent: int, width: int) -> dict[int, tuple[int, int, int]]:
        """Sums over pieces of ``width`` within stretches of width ``parent``, as (width, bytes, groups) by start."""
        shift, above = width.bit_length() - 1, parent.bit_length() - 1
        inside = F.shiftright("place", above).isin([(start - HALF) >> above for start in starts]) if starts else F.lit(True)
        rows = (
            groups.where(inside)
            .groupBy(F.shiftright("place", shift).alias("piece"))
            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("groups"))
            .collect()
        )
        return {(r.piece << shift) + HALF: (width, r.bytes, r.groups) for r in rows}

    sums = summed([], 1 << 63, 1 << (64 - max(BITS, (2 * FINEST * shards).bit_length())))
    if not sums:
        return []
    while True:
        parts = Stretches(sums)
        low, high = -(-parts.total // shards), parts.total
        filled = zip(parts.ends, [0, *parts.ends], parts.single)
        unsure = {i for i, (end, begin, single) in enumerate(filled) if not single and (end - begin) * shards * FINEST > parts.total}
        while low < high and not unsure:
            middle = (low + high) // 2
            enough, _, coarse = parts.fill(middle, shards)
            if enough is None:
                unsure = coarse
                break
            low, high = (low, middle) if enough else (middle + 1, high)
        if not unsure:
            _, _, unsure = parts.fill(low, shards)
            if not unsure:
                return [parts.starts[i] - HALF for i in parts.spread(low, shards)[1:] if i < len(parts.starts)]
        widest = max(parts.widths[i] for i in unsure)
        chosen = [i for i in unsure if parts.widths[i] == widest]
        for i in chosen:
            del sums[parts.starts[i]]
        sums |= summed([parts.starts[i] for i in chosen], widest, max(1, widest >> BITS))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with its ``size``, ``shard`` and gapless ``slot`` within the shard."""
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = docs.withColumns({"_place": F.xxhash64(whole), "size": (F.octet_length(whole) + 1).cast("long")})
    groups = stage(sized.groupBy(F.col("_place").alias("place")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "groups")
    large = large_groups(groups, shards)
    cuts = even_cuts(groups.where(~F.col("place").isin(large)), shards - len(large))
    alone, begins = (F.lit(places).cast("array<long>") for places in (large, cuts))
    passed = F.size(F.filter(begins, lambda begin: begin <= F.col("_place")))
    number = F.array_position(alone, F.col("_place")).cast("int")
    shard = F.when(number > 0, number - 1).otherwise(passed + len(large))
    rows = groups.agg(F.sum("rows")).first()[0] or 0
    buckets = max(1, -(-rows // ROWS_PER_BUCKET)) * 8
    placed = sized.withColumn("shard", shard).withColumn("_bucket", F.pmod(F.xxhash64(key, "_place", "size"), F.lit(buckets)).cast("int"))

    # Slots count on from bucket to bucket, so no task ever numbers a whole shard.
    counts = placed.groupBy("shard", "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_bucket").orderBy(key, "_place")
    numbered = placed.withColumn("_row", F.row_number().over(within))
    return (
        numbered.join(offsets, ["shard", "_bucket"])
        .withColumn("slot", F.col("_offset") + F.col("_row") - 1)
        .drop("_place", "_bucket", "_offset", "_row")
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the documents below ``path``, one folder per shard."""
    assign_shards(docs, shards, key, text).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
