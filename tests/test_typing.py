"""Lenient typing of raw text, on small rows that exercise the odd cases."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.typing import parse_invoice_time, parse_price, parse_quantity, trim_spaces
from tillroll.operators.conform import prepare_order_lines, type_products


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_quantity_integers_decimals_and_junk(spark):
    values = ["6", " 7 ", "+3", "-5", "6.0", "-2.5", "3.7", ".5", "-.5", "3000000000",
              "2147483647", "-2147483648", "2147483648", "n/a", "1e3", "1,5", "", None, "12abc"]
    expected = [6, 7, 3, -5, 6, -2, 3, 0, 0, None, 2147483647, -2147483648, None, None, None,
                None, None, None, None]
    assert _one_col(spark, values, parse_quantity) == expected


def test_price_decimal_text_only(spark):
    values = ["4", " 3.5", "-3.1", "2.69 ", "n/a", "1,25", None, "0", "-0.62", ".5", "1e2", "\t2.10\t", "3."]
    expected = [4.0, 3.5, -3.1, 2.69, None, None, None, 0.0, -0.62, 0.5, None, 2.1, 3.0]
    assert _one_col(spark, values, parse_price) == expected


def test_invoice_time_strict_layout(spark):
    values = ["1/18/2011 10:01", "12/16/2010 19:09", "11/21/2011 9:51", "01/02/2023 05:06",
              "2/30/2023 5:06", "3/4/2020", "3/4/2020 5:06:07", "unknown", None, "1/2/2023 24:00",
              "1/2/2023 5:6", " 1/2/2023 5:06", "2/29/2024 0:00", "13/1/2023 1:00"]
    expected = [dt.datetime(2011, 1, 18, 10, 1), dt.datetime(2010, 12, 16, 19, 9),
                dt.datetime(2011, 11, 21, 9, 51), dt.datetime(2023, 1, 2, 5, 6),
                None, None, None, None, None, None, None, None, dt.datetime(2024, 2, 29, 0, 0), None]
    assert _one_col(spark, values, parse_invoice_time) == expected


def test_trim_removes_spaces_only(spark):
    values = ["  BATHROOM SIGN ", "\tTAB\t", "SWEETIES  STICKERS", "   ", None]
    assert _one_col(spark, values, trim_spaces) == ["BATHROOM SIGN", "\tTAB\t", "SWEETIES  STICKERS", "", None]


def test_preparation_keeps_rows_and_is_idempotent(spark):
    rows = [("541431", "23166", "74215", "1/18/2011 10:01", "12346"),
            ("C541433", "23166", "-74215", "1/18/2011 10:17", "12346"),
            ("549222", "20665", "n/a", "unknown", None),
            ("549222", "20665", "n/a", "unknown", None)]
    raw = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string")
    once = prepare_order_lines(raw)
    twice = prepare_order_lines(once)
    assert once.count() == 4
    assert [f.dataType.simpleString() for f in once.schema.fields] == ["string", "string", "int", "timestamp", "string"]
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    products = spark.createDataFrame([("21725", "SWEETIES  STICKERS ", "4")], "StockCode string, Description string, UnitPrice string")
    p1 = type_products(products)
    p2 = type_products(p1)
    assert p1.collect() == p2.collect() == [("21725", "SWEETIES  STICKERS", 4.0)]
    assert p1.schema["UnitPrice"].dataType.simpleString() == "double"


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("6.0", "1/2/2023 5:06", " 4")], "q string, d string, p string")
    plan = df.select(parse_quantity("q"), parse_invoice_time("d"), parse_price("p"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
