"""Top-k and top-n-per-group.

A global top-k is a sort with a limit, which Spark runs as a per-task
top-k followed by one small merge.  A per-group top-n numbers rows with
``row_number`` and keeps the first n; Spark cuts each group to n rows on
the map side before the shuffle, so a huge group costs no more to move
than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.store import stored_step


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order."""
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
           partition: Sequence[str] = ()) -> DataFrame:
    """Adds a 1-based ``row_number`` within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def number_rows(df: DataFrame, order: Sequence[Column], number_col: str) -> DataFrame:
    """``df`` with its rows numbered from 1 in the given order.

    No task sorts the whole table: rows are dealt into ranges of the order,
    and each range is numbered after all rows of the ranges before it.  Rows
    that tie in ``order`` share a range and are numbered in any order, so end
    it with a column that tells rows apart.
    """
    ranged = stored_step(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranged.groupBy("_range").count().select(  # one row for each partition
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.withColumn(number_col, F.row_number().over(within)).join(F.broadcast(firsts), "_range")
        .withColumn(number_col, F.col(number_col) + F.col("_first")).drop("_range", "_first")
    )


def total_before(df: DataFrame, key: str, value: str, total_col: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows whose ``key``, a whole number, is smaller; 0 if there are none.

    Like :func:`number_rows`, this sums within ranges and adds what stands in
    the ranges before, so that no task sorts the whole table.
    """
    ranged = stored_step(df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("sum")).select(  # one row for each partition
        "_range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("_range").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn(total_col, F.coalesce(F.sum(value).over(within), F.lit(0))).join(F.broadcast(sums), "_range")
        .withColumn(total_col, F.col(total_col) + F.col("_earlier")).drop("_range", "_earlier")
    )
