"""Approximate aggregates whose sketches merge before the shuffle.

A hot group costs no more than a small one, and one pass over the rows is
enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of the values a distinct-count sketch holds; up to that many, counts are exact.
SKETCH_SIZE = 14


def distinct_count_estimate(df: DataFrame, keys: Sequence[str], value: str, alias: str = "estimate") -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group, exact for small groups, within about 1% for others."""
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), SKETCH_SIZE)  # sketches pass over empty text
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).cast("double").alias(alias))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
              names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (rank error about ``1 / accuracy``) and the count."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(*keys).agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
