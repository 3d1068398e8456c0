"""Values that reports easily treat wrongly: empty text, empty tables, parts of a second, rare products."""

import datetime as dt

from tillroll.operators.estimates import distinct_count_estimate


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("A", ""), ("A", "a"), ("A", None), ("B", None)], "Country string, CustomerID string")
    assert {tuple(r) for r in distinct_count_estimate(df, ["Country"], "CustomerID").collect()} == {("A", 2.0), ("B", 0.0)}
