"""Delivered text files come back exactly, and records that do not fit are set aside."""

from collections import Counter
from pathlib import Path

from tillroll.plans.pipelines import Layout, load_dimensions
from tillroll.plans.raw_store import load_delimited_sources, raw_records
from tillroll.settings import fresh_folder
from tillroll.sources import store
from tillroll.sources.csv import RAW_TEXT_OPTIONS

#: Invented values that delimited text easily loses.
VALUES = [None, "", " x ", 'say "hi"', '"', "back\\slash", "end\\", '\\"', "two\nlines", "cr\rlf\r\n", "tab\t", "a,b", "é", "é", "#c", "\n", "null"]


def _local(path):
    return path.removeprefix("file://").removeprefix("file:")


def test_every_value_comes_back(spark):
    root = fresh_folder(spark, "test_raw")
    products = [(a, b, "1") for a in VALUES for b in VALUES] + [("1", "x", None)] * 2
    customers = [(a, b) for a in VALUES for b in VALUES]
    orders = [("1", a, "2", b, None) for a in VALUES for b in VALUES]
    tables = {"products": (products, "StockCode string, Description string, UnitPrice string"),
              "customers": (customers, "CustomerID string, Country string"),
              "orders": (orders, "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string")}
    files = {}
    for source, (rows, schema) in tables.items():
        files[source] = f"{root}/delivered/{source}"
        spark.createDataFrame(rows, schema).write.options(**RAW_TEXT_OPTIONS).csv(files[source])
    for _ in range(2):  # a second load replaces the first
        assert load_delimited_sources(spark, files, root) == dict.fromkeys(tables, 0)
        got = Counter((r.source, tuple(r.fields)) for r in raw_records(spark, root).collect())
        assert got == Counter((source, row) for source, (rows, _) in tables.items() for row in rows)

    # The dimension load starts from the raw store, and its rejects are read back whole.
    layout = Layout(f"{root}/refresh")
    summary = {r.source: r for r in load_dimensions(spark, store.read_parquet(spark, f"{root}/products"),
                                                    store.read_parquet(spark, f"{root}/customers"), layout).collect()}
    rejects = store.read_csv(spark, layout.products_rejected, store.read_parquet(spark, f"{root}/products").schema.add("reject_reason", "string"))
    assert rejects.count() == summary["products"].rows_rejected == len([p for p in products if not (p[0] or "")[:1].isdigit() or p[1] is None])
    assert Counter(tuple(r)[:3] for r in rejects.collect()) == Counter(p for p in products if not (p[0] or "")[:1].isdigit() or p[1] is None)


def test_records_with_a_wrong_number_of_fields_are_set_aside(spark):
    root = fresh_folder(spark, "test_aside")
    folder = Path(_local(root))
    folder.mkdir(parents=True)
    # Columns of the catalog stand in another order here, and the order file's header is wrong.
    (folder / "p.csv").write_text('UnitPrice,StockCode,Description\r\n1,21,SIGN\r\n1,22\r\n2,23,"A\r\nB",x\r\n', newline="")
    (folder / "c.csv").write_text("CustomerID,Country\n1,Norland\n")
    (folder / "o.csv").write_text('a,b,c,d,e\n9,21,1,1/1/2023 1:00,1\n9,21,1\n')
    aside = load_delimited_sources(spark, {s: f"{root}/{s[0]}.csv" for s in ("products", "customers", "orders")}, root)
    assert aside == {"products": 2, "customers": 0, "orders": 1}
    assert {(r.source, *r.fields) for r in raw_records(spark, root).collect()} == {
        ("products", "21", "SIGN", "1"), ("customers", "1", "Norland"), ("orders", "9", "21", "1", "1/1/2023 1:00", "1")}
    records = {r.record for r in store.read_parquet(spark, f"{root}/products_set_aside").collect()}
    assert records == {"1,22", '2,23,"A\r\nB",x'}
