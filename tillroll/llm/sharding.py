"""Cut a table into shards of nearly equal bytes, keeping equal texts together.

Texts are dealt into a fixed number of ordered groups by their hash, so that
copies always share a group.  The smallest shard capacity that still fits is
found by binary search: a greedy pass over the group sizes tells whether a
capacity is enough.  Only the sizes of the groups, a fixed number of them,
reach the driver; rows are counted and placed by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

#: Ordered groups that texts are dealt into; a shard's size is exact to one of them.
GROUPS = 1 << 16
#: Parts in which the rows of a shard are numbered side by side.
PARTS = 1 << 10


def greedy_cuts(sizes: Sequence[int], capacity: int) -> list[int]:
    """First group of every shard but the first, filling each up to ``capacity``."""
    cuts, load = [], 0
    for i, size in enumerate(sizes):
        if load + size > capacity and load:
            cuts.append(i)
            load = 0
        load += size
    return cuts


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """Smallest capacity at which contiguous runs of ``sizes`` fit in ``shards``."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's shard and its place there.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes of the
    text, none for NULL, plus 1), ``text_crc32``, ``shard`` from 0 and
    ``slot``, which counts the rows of a shard from 0 without gaps.  Rows
    with equal texts, NULL and empty included, share a shard; a text whose
    copies exceed the average shard makes that shard larger.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored_step(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(GROUPS)).alias("group"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(7)), F.lit(PARTS)).alias("part"),
    ), "shard-rows")
    sizes = [0] * GROUPS
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    cuts = greedy_cuts(sizes, smallest_capacity(sizes, shards))
    placed = rows.withColumn("shard", sum(((F.col("group") >= c).cast("int") for c in cuts), F.lit(0)))

    # Slots: number the rows of each part, after all rows of the parts before it.
    parts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    return (
        placed.withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), ["shard", "part"])  # at most shards x PARTS rows
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot"))
    )


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
