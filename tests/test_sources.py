"""CSV sources and session-independent typing."""

from pathlib import Path

import pytest

from tillroll.functions.typing import parse_invoice_time, parse_quantity
from tillroll.plans.sales import top_countries_by_customers
from tillroll.settings import fresh_folder
from tillroll.sources.csv import read_headed_csv, read_order_csv


def _local(path):
    return path.removeprefix("file://").removeprefix("file:")


def test_order_files_bind_by_position(spark):
    root = _local(fresh_folder(spark, "test_csv"))
    Path(root).mkdir(parents=True)
    # Rows of the public sample that the reports were specified with; the header names the columns in another order.
    (Path(root) / "orders.csv").write_text(
        "﻿CustomerID,InvoiceNo,StockCode,Quantity,InvoiceDate\r\n"
        "541431,23166,74215,1/18/2011 10:01,12346\r\n"
        '549222,"20665",6,4/7/2011 10:43,\r\n', encoding="utf-8")
    rows = read_order_csv(spark, root).collect()
    assert [tuple(r) for r in rows] == [("541431", "23166", "74215", "1/18/2011 10:01", "12346"),
                                        ("549222", "20665", "6", "4/7/2011 10:43", None)]
    with pytest.raises(Exception):
        read_order_csv(spark, root, enforceSchema="false").collect()


def test_headed_files_keep_raw_text(spark):
    root = _local(fresh_folder(spark, "test_csv_headed"))
    Path(root).mkdir(parents=True)
    (Path(root) / "products.csv").write_text(
        'StockCode,Description,UnitPrice\n21171,"BATHROOM METAL SIGN ",4.36\n21725,SWEETIES  STICKERS,4\n')
    rows = read_headed_csv(spark, root).collect()
    assert [tuple(r) for r in rows] == [("21171", "BATHROOM METAL SIGN ", "4.36"),
                                        ("21725", "SWEETIES  STICKERS", "4")]


def test_typing_ignores_the_ansi_setting(spark):
    df = spark.createDataFrame([("x", "2/30/2020 5:06"), ("3000000000", "3/4/2020"), ("6.0", "1/1/2020 0:00"),
                                ("3.7", "3/4/2020 5:06:07")], "q string, d string")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append([tuple(r) for r in df.select(parse_quantity("q"), parse_invoice_time("d")).collect()])
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
    assert [r[0] for r in results[0]] == [None, None, 6, 3]
    assert [r[1] is None for r in results[0]] == [True, True, False, True]


def test_top_countries_breaks_ties_by_name(spark):
    # Eleven invented countries with one customer each: a tie at tenth place.
    rows = [(str(i), f"Country{chr(ord('K') - i)}") for i in range(11)] + [("99", "CountryZ"), ("98", "CountryZ")]
    got = [r.Country for r in top_countries_by_customers(spark.createDataFrame(rows, "CustomerID string, Country string")).collect()]
    assert got == ["CountryZ"] + sorted(f"Country{chr(ord('K') - i)}" for i in range(11))[:9]
