"""Batch jobs that store tables: outputs, rejects, reruns and failure modes."""

import pytest
from pyspark.sql import types as T

from tillroll.plans.pipelines import Layout, full_refresh, load_dimensions, load_facts
from tillroll.settings import fresh_folder
from tillroll.sources import store

RAW_PRODUCTS = "StockCode string, Description string, UnitPrice string"
RAW_CUSTOMERS = "CustomerID string, Country string"
RAW_LINES = "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string"
REJECT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                              ("StockCode", "Description", "UnitPrice", "reject_reason")])


def test_dimension_load_stores_everything_and_counts(spark):
    products = spark.createDataFrame(
        [("21725", "  SWEETIES  ", "4"), ("POST", " postage ", "1"), (None, "x", "1"), ("21725", "  SWEETIES  ", "4")],
        RAW_PRODUCTS)
    customers = spark.createDataFrame([("1", "Norland"), ("2", None)], RAW_CUSTOMERS)
    layout = Layout(fresh_folder(spark, "test_dims"))
    summary = {r.source: tuple(r)[1:] for r in load_dimensions(spark, products, customers, layout).collect()}
    assert summary == {"products": (4, 2, 2), "customers": (2, 1, 1)}
    stored = store.read_parquet(spark, layout.products).collect()
    assert [tuple(r) for r in stored] == [("21725", "SWEETIES", 4.0)] * 2
    rejects = store.read_csv(spark, layout.products_rejected, REJECT_SCHEMA).collect()
    # Outer spaces of raw values survive the CSV round trip.
    assert sorted((r.StockCode or "", r.Description, r.reject_reason) for r in rejects) == [
        ("", "x", "missing_stock_code"), ("POST", " postage ", "stock_code_not_digit")]
    assert store.read_parquet(spark, layout.path("top_countries_by_customers")).count() == 1


def test_clean_rerun_replaces_old_rejects(spark):
    layout = Layout(fresh_folder(spark, "test_rerun"))
    dirty = spark.createDataFrame([("A1", "x", "1"), ("1", "y", "2")], RAW_PRODUCTS)
    clean = spark.createDataFrame([("1", "y", "2")], RAW_PRODUCTS)
    customers = spark.createDataFrame([("1", "Norland")], RAW_CUSTOMERS)
    load_dimensions(spark, dirty, customers, layout)
    assert store.read_csv(spark, layout.products_rejected, REJECT_SCHEMA).count() == 1
    load_dimensions(spark, clean, customers, layout)
    assert store.read_csv(spark, layout.products_rejected, REJECT_SCHEMA).count() == 0


def test_fact_load_needs_stored_dimensions(spark):
    lines = spark.createDataFrame([("1", "1", "2", "1/1/2023 1:00", "1")], RAW_LINES)
    with pytest.raises(FileNotFoundError):
        load_facts(spark, lines, Layout(fresh_folder(spark, "test_missing")))


def test_full_refresh_writes_only_under_its_layout(spark):
    products = spark.createDataFrame([("1", "y", "2")], RAW_PRODUCTS)
    customers = spark.createDataFrame([("1", "Norland"), ("2", "Ostmark")], RAW_CUSTOMERS)
    lines = spark.createDataFrame([("9", "1", "3", "1/1/2023 1:00", "1"), ("C9", "1", "-1", "1/2/2023 1:00", "2"),
                                   ("8", "7", "x", "nope", None)], RAW_LINES)
    layout = Layout(fresh_folder(spark, "test_refresh"))
    counts = {r.output: r.row_count for r in full_refresh(spark, products, customers, lines, layout).collect()}
    assert counts == {"products": 1, "customers": 2, "products_rejected": 0, "customers_rejected": 0,
                      "top_countries_by_customers": 2, "revenue_by_country": 3, "price_vs_volume": 1,
                      "top_priced_per_month": 3}
    rev = {r.Country: r.TotalRevenue for r in store.read_parquet(spark, layout.path("revenue_by_country")).collect()}
    assert rev == {"Norland": 6.0, "Ostmark": -2.0, None: 0.0}


def test_partitioned_stores_bound_files_and_keep_every_row(spark):
    from pathlib import Path

    from tillroll.plans.inputs import Inputs
    from tillroll.plans.pipelines import compact_hourly_files, partitioned_fact_write
    from tests.support import assert_same_rows, data_dir

    i = Inputs.at(spark, data_dir("odd"))
    table = fresh_folder(spark, "test_compact")
    back = compact_hourly_files(spark, i.raw.order_lines, table)
    typed = i.lines_with_feed.selectExpr("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID",
                                         "source_file", "to_date(arrived_at) AS arrival_date")
    assert_same_rows(back.collect(), typed.collect())
    snapshot = Path(store.latest_snapshot(spark, table).removeprefix("file:"))
    per_date = [len(list(d.glob("part-*"))) for d in snapshot.glob("arrival_date=*")]
    assert per_date and max(per_date) <= 2

    facts = fresh_folder(spark, "test_facts")
    back = partitioned_fact_write(spark, i.enriched(), facts)
    assert back.count() == i.enriched().count()
    snapshot = Path(store.latest_snapshot(spark, facts).removeprefix("file:"))
    assert (snapshot / "Year=__HIVE_DEFAULT_PARTITION__").exists()
    assert back.where("InvoiceDate IS NULL AND Year IS NULL AND Month IS NULL").count() == \
        i.enriched().where("InvoiceDate IS NULL").count()
