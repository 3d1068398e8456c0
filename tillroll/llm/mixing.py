"""Mix the documents of several sources to target weights.

How much of each source to take follows from its weight and its size.  Which
documents to take follows from a hash of each: those below the source's
threshold.  The threshold is read off a histogram of words by hash bucket;
only the one bucket in which the budget runs out is looked at again, in finer
buckets, until a single document is left in it.  Nothing is sorted, a smaller
budget always takes a part of what a larger one takes, and the same documents
are taken on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.ranking import number_rows
from tillroll.sources.store import stored_step
from tillroll.sources.tables import read_table

#: A hash of LEVELS * BITS bits is read from the top, BITS at a time.
LEVELS, BITS = 4, 15
WORD = r"[^\x20\x09-\x0D]+"


def rotating_weights(docs: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """``source_col`` and ``weight``: the given weights in turn for the sources in order of their names, NULL last."""
    sources = number_rows(docs.select(source_col).distinct(), [F.col(source_col).asc_nulls_last()], "number")
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    return sources.select(source_col, F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined to one row for each source; NULL is a source as well."""
    return rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def fair_level(sources: DataFrame, budget: float, most: float) -> float:
    """Words for each unit of weight, such that all shares add up to ``budget``.

    No source gives more than ``most`` times its ``source_size``; what is
    over goes to the others by weight, until none is above.
    """
    level, full = 0.0, -1
    while True:
        above = F.col("source_size") * most < F.col("weight") * level
        count, taken, weight = sources.agg(
            F.count_if(above), F.sum(F.when(above, F.col("source_size") * most)), F.sum(F.when(~above, F.col("weight")))).first()
        if not weight:
            return float("inf") if count else 0.0
        if count == full:
            return level
        level, full = (budget - (taken or 0)) / weight, count


def _bucket(level: int) -> Column:
    """The hash down to the bits of ``level``."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1))


def _thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the hash at which ``rest`` words are reached.

    Returns ``source``, ``threshold``, the ``words`` that have this very hash
    and ``rest``, what is left to take of them.
    """
    limits = sources.select("source", "rest")
    for level in range(LEVELS):
        sums = rows.groupBy("source", _bucket(level).alias("threshold")).agg(F.sum("size").alias("words"))
        before = Window.partitionBy("source").orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)  # 2 ** BITS rows at most
        sums = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        limits = stored_step(
            _with_source(sums, limits.select("source", "rest")).where("before <= rest and rest < before + words")
            .select("source", "threshold", "words", (F.col("rest") - F.col("before")).alias("rest")), "mix-thresholds")
        rows = _with_source(rows, limits.select("source", "threshold")).where(_bucket(level) == F.col("threshold")).drop("threshold")
        if level == 0:
            rows = stored_step(rows, "mix-boundary")  # the finer histograms read only these few
    return limits


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                budget: float | None = None, most: int = 3) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has ``source_col`` and ``weight``, one row for each source;
    documents of other sources are not taken.  ``budget`` is the number of
    words of the mix, by default as many as there are.  A source is repeated
    up to ``most`` times.

    Returns one row per input row: ``id_col``, ``source_col``, ``size`` (words
    between white space; none for NULL), ``source_size``, ``target`` (words
    to take from the source) and ``copies``.  The words taken from a source
    differ from its target by at most half of one document.  Rows that are
    equal in id and text are taken alike, and then all of them count as that
    one document.  Documents without words are taken as often as their hash
    says.
    """
    rows = stored_step(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(id_col, text_col).alias("hash")), "mix-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored_step(_with_source(sizes, weights.select(F.col(source_col).alias("source"), "weight")), "mix-sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fair_level(sources, budget, most)
    sources = sources.withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * level))
    sources = sources.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    sources = sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    limits = _thresholds(rows, sources)
    sources = stored_step(_with_source(sources.drop("rest"), limits, "left"), "mix-targets")
    key = _bucket(LEVELS - 1)
    more = (key < F.col("threshold")) | (key == F.col("threshold")) & (F.col("rest") * 2 > F.col("words"))
    copies = F.coalesce(F.col("whole") + more.cast("int"), F.col("whole"), F.lit(0)).cast("int")
    return _with_source(rows, sources, "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.alias("copies"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the words that a mix of their sources by the weights 1, 2 and 3 in turn takes of each."""
    docs = read_table(spark, folder, "documents")
    mixed = mix_sources(docs, rotating_weights(docs, (1, 2, 3)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
