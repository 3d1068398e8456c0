"""Customer value against SQL is in test_against_sql; here: ranks with ties, and what the purchase model may know."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import data_dir
from tillroll.operators.ranking import number_rows
from tillroll.plans.inputs import Inputs
from tillroll.plans.retention import customer_lifetime_value, repeat_purchase_prediction, third_of

LINES = "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp, CustomerID string"


def test_thirds_equal_a_plain_ranking(spark):
    for values in ([5] * 7, [1, 1, 2, 2, 2, 3, 9], list(range(10)), [4], [1, 2]):
        df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "CustomerID string, v long")
        got = df.select("v", third_of(df, "v").alias("third")).collect()
        assert all(r.third == 1 + 3 * sum(x < r.v for x in values) // len(values) for r in got)


def test_rows_are_numbered_in_order_across_tasks(spark):
    df = spark.range(5000).select("id", (F.col("id") % 3).alias("tie")).repartition(7)
    rows = number_rows(df, [F.desc("tie"), F.col("id")], "place").collect()
    expected = sorted(((-r.tie, r.id) for r in rows))
    assert [(-r.tie, r.id) for r in sorted(rows, key=lambda r: r.place)] == expected
    assert sorted(r.place for r in rows) == list(range(1, 5001))


def test_buyers_are_told_from_others_without_looking_ahead(spark):
    lines = Inputs.at(spark, data_dir("sf0.1")).lines.cache()
    cutoff = lines.agg(F.max("InvoiceDate")).first()[0] - dt.timedelta(days=90)
    rows = repeat_purchase_prediction(lines).collect()
    assert len(rows) > 1000 and all(0 <= r.probability <= 1 for r in rows)
    ranked = sorted(rows, key=lambda r: r.probability)
    ranks: dict = {}
    for i, r in enumerate(ranked, 1):
        ranks.setdefault(r.probability, []).append(i)
    mean = {p: sum(x) / len(x) for p, x in ranks.items()}
    buyers = [mean[r.probability] for r in rows if r.bought]
    others = len(rows) - len(buyers)
    assert (sum(buyers) - len(buyers) * (len(buyers) + 1) / 2) / (len(buyers) * others) > 0.6
    early = repeat_purchase_prediction(lines.where(F.col("InvoiceDate") <= F.lit(cutoff)), cutoff).collect()
    assert {r.CustomerID: r.probability for r in early} == {r.CustomerID: r.probability for r in rows}
    assert not any(r.bought for r in early)
    lines.unpersist()


def test_few_lines_still_give_a_result(spark):
    none = spark.createDataFrame([], LINES)
    products = spark.createDataFrame([("A", 2.0)], "StockCode string, UnitPrice double")
    assert repeat_purchase_prediction(none).count() == 0 and customer_lifetime_value(none, products).count() == 0
    one = spark.createDataFrame([("1", "A", 3, dt.datetime(2023, 1, 1), "c"), ("C2", "A", -1, None, "c"), ("3", "A", 1, None, "d")], LINES)
    assert [(r.bought, r.probability) for r in repeat_purchase_prediction(one, dt.datetime(2023, 1, 1)).collect()] == [(False, 0.0)]
    assert [tuple(r) for r in customer_lifetime_value(one, products).collect()] == [("c", 4.0, "111", None)]


def test_customers_are_scored_in_a_session_that_observed_a_load(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    days = lambda *n: [dt.datetime(2023, 1, 1) + dt.timedelta(days=d) for d in n]
    times = {"back": days(0, 50, 120, 200), "gone": days(0), "late": days(80, 130)}
    lines = spark.createDataFrame([(f"{c}{i}", "A", 1, t, c) for c, ts in times.items() for i, t in enumerate(ts)], LINES)
    got = {r.CustomerID: r for r in repeat_purchase_prediction(lines, dt.datetime(2023, 1, 1) + dt.timedelta(days=180)).collect()}
    assert {c: r.bought for c, r in got.items()} == {"back": True, "gone": False, "late": False}
    assert 0 <= got["gone"].probability < got["back"].probability <= 1
