"""Groupings with nearly as many groups as rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import grouping
from tillroll.plans.estimates import stratified_sample_by_country


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_A_TASK", 10)


def _lines(spark):
    """Invented order lines, each delivered twice, one of them without a customer."""
    once = spark.range(50).select(
        F.col("id").cast("string").alias("InvoiceNo"), F.lit("A").alias("StockCode"), F.lit("1").alias("Quantity"),
        F.lit("1/1/2024 10:00").alias("InvoiceDate"), F.when(F.col("id") > 0, "7").alias("CustomerID"))
    return once.unionByName(once).withColumn("arrived_at", F.timestamp_seconds(F.monotonically_increasing_id()))


def test_sampled_lines_are_grouped_in_tasks_of_bounded_size(spark, small_tasks):
    # 0.0 and -0.0 are one value to a grouping.
    enriched = _lines(spark).drop("arrived_at").withColumn("Revenue", F.when(F.rand(1) < 0.5, 0.0).otherwise(F.lit(-0.0))).withColumn(
        "Country", F.when(F.col("CustomerID") == "7", "Norland"))
    found = stratified_sample_by_country(enriched, fraction=1.0)
    assert found.rdd.getNumPartitions() == 11
    assert found.count() == 100
