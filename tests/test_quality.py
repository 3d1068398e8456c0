"""Validation laws and reject reasons."""

from pyspark.sql import functions as F

from tillroll.operators.quality import Rule, rejected_rows, split_valid, valid_rows
from tillroll.plans.dimensions import customer_rejects, product_rejects
from tillroll.operators.quality import product_rules
from tests.support import data_dir


def test_valid_plus_rejected_is_the_input(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/product_catalog.parquet")
    valid, rejected = split_valid(raw, product_rules())
    back = valid.unionByName(rejected.drop("reject_reason"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_first_failed_rule_names_the_reason(spark):
    rows = [(None, "x", "1"), ("M123", None, "1"), ("123A", None, "1"), (" 12", "x", "1"),
            ("POST", "x", "1"), ("21171", "   ", "n/a"), ("21171", "x", None)]
    raw = spark.createDataFrame(rows, "StockCode string, Description string, UnitPrice string")
    reasons = {(r.StockCode, r.reject_reason) for r in product_rejects(raw).collect()}
    assert reasons == {(None, "missing_stock_code"), ("M123", "stock_code_not_digit"),
                       ("123A", "missing_description"), (" 12", "stock_code_not_digit"),
                       ("POST", "stock_code_not_digit")}
    assert {r.StockCode for r in valid_rows(raw, product_rules()).collect()} == {"21171"}


def test_customer_reasons(spark):
    rows = [(None, "Norland"), ("1", None), (None, None), ("2", "Unspecified"), ("3", "norland ")]
    raw = spark.createDataFrame(rows, "CustomerID string, Country string")
    got = sorted((r.CustomerID or "", r.reject_reason) for r in customer_rejects(raw).collect())
    assert got == [("", "missing_customer_id"), ("", "missing_customer_id"), ("1", "missing_country")]


def test_rule_that_is_null_counts_as_failed(spark):
    raw = spark.createDataFrame([(1,), (None,)], "x int")
    rules = [Rule("too_small", F.col("x") > 0)]
    assert valid_rows(raw, rules).count() == 1
    assert rejected_rows(raw, rules).count() == 1
