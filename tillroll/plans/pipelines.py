"""Batch jobs that store tables: the dimension load, the fact load, the full
refresh, the partitioned fact store and the compaction of hourly drops.

Every output is written as a new snapshot (:mod:`tillroll.sources.store`),
so each run replaces the previous output whole without deleting anything
and readers never see a half-written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.typing import calendar_month, calendar_year
from tillroll.operators.conform import type_order_lines, type_products
from tillroll.operators.quality import customer_rules, product_rules
from tillroll.plans.dimensions import CUSTOMER_REJECTS_SQL, PRODUCT_REJECTS_SQL, store_dimension
from tillroll.plans.inputs import Inputs, with_star
from tillroll.plans.sales import (
    PRICE_VS_VOLUME_SQL,
    REVENUE_BY_COUNTRY_SQL,
    TOP_COUNTRIES_BY_CUSTOMERS_SQL,
    TOP_PRICED_PER_MONTH_SQL,
    price_vs_volume,
    revenue_by_country,
    top_countries_by_customers,
    top_priced_per_month,
)
from tillroll.settings import fresh_folder
from tillroll.sources import store
from tillroll.sources.csv import bind_order_columns


@dataclass(frozen=True)
class Layout:
    """Where a refresh stores its outputs; every path is a parameter."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def products(self) -> str:
        return self.path("products")

    @property
    def customers(self) -> str:
        return self.path("customers")

    @property
    def products_rejected(self) -> str:
        return self.path("products_rejected")

    @property
    def customers_rejected(self) -> str:
        return self.path("customers_rejected")


DIMENSION_OUTPUTS = ("products", "customers", "products_rejected", "customers_rejected",
                     "top_countries_by_customers")
FACT_REPORTS = ("revenue_by_country", "price_vs_volume", "top_priced_per_month")

LOAD_SUMMARY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_valid", T.LongType(), False),
    T.StructField("rows_rejected", T.LongType(), False),
])


def load_dimensions(spark: SparkSession, catalog: DataFrame, customers: DataFrame,
                    layout: Layout) -> DataFrame:
    """Validate and store both dimensions, their rejects and the top-countries report."""
    prod = store_dimension(
        catalog.select("StockCode", "Description", "UnitPrice"), product_rules(),
        lambda df: type_products(df).select("StockCode", "Description", "UnitPrice"),
        layout.products, layout.products_rejected, "products",
    )
    cust = store_dimension(
        customers.select("CustomerID", "Country"), customer_rules(), lambda df: df,
        layout.customers, layout.customers_rejected, "customers",
    )
    stored = store.read_parquet(spark, layout.customers)
    store.write_parquet(top_countries_by_customers(stored), layout.path("top_countries_by_customers"))
    return spark.createDataFrame([prod, cust], LOAD_SUMMARY_SCHEMA)


def load_facts(spark: SparkSession, order_lines: DataFrame, layout: Layout) -> DataFrame:
    """Type order lines once, join the stored dimensions, store three reports.

    Fails if a stored dimension is missing.  The typed lines are persisted
    for the three report writes and released afterwards; a lost executor
    only recomputes its own partitions from the scan.
    """
    products = store.read_parquet(spark, layout.products)
    customers = store.read_parquet(spark, layout.customers)
    lines = type_order_lines(bind_order_columns(order_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {
            "revenue_by_country": revenue_by_country(lines, products, customers),
            "price_vs_volume": price_vs_volume(lines, products),
            "top_priced_per_month": top_priced_per_month(lines, products),
        }
        counts = []
        for name, df in reports.items():
            store.write_parquet(df, layout.path(name))
            counts.append((name, store.read_parquet(spark, layout.path(name)).count()))
    finally:
        lines.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


def full_refresh(spark: SparkSession, catalog: DataFrame, customers: DataFrame,
                 order_lines: DataFrame, layout: Layout) -> DataFrame:
    """Dimension load, then fact load against the dimensions just stored."""
    load_dimensions(spark, catalog, customers, layout)
    load_facts(spark, order_lines, layout)
    counts = []
    for name in DIMENSION_OUTPUTS + FACT_REPORTS:
        if name.endswith("_rejected"):
            df = store.read_csv(spark, layout.path(name), T.StructType([T.StructField("x", T.StringType())]))
        else:
            df = store.read_parquet(spark, layout.path(name))
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "output string, row_count bigint")


def partitioned_fact_write(spark: SparkSession, enriched: DataFrame, table: str) -> DataFrame:
    """Store enriched lines partitioned by Year and Month; returns the read-back.

    Spark sizes the writers by the bytes of each month: small months share a
    task and busy ones are split over several.
    """
    dated = enriched.withColumns({"Year": calendar_year(), "Month": calendar_month()})
    path = store.write_parquet(dated.hint("rebalance", F.col("Year"), F.col("Month")), table, ["Year", "Month"])
    return spark.read.parquet(path)


def compact_hourly_files(spark: SparkSession, raw_lines: DataFrame, table: str) -> DataFrame:
    """Rewrite order drops as typed Parquet partitioned by arrival date.

    The number of files per date follows its size; the source files are only read.
    """
    typed = type_order_lines(raw_lines).select(
        "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID", "source_file",
        F.to_date("arrived_at").alias("arrival_date"),
    )
    path = store.write_parquet(typed.hint("rebalance", F.col("arrival_date")), table, ["arrival_date"])
    return spark.read.parquet(path)


# -- runners: outputs go to a fresh folder under the shared root -------------

def run_load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.at(spark, folder).raw
    return load_dimensions(spark, raw.catalog, raw.customers, Layout(fresh_folder(spark, "refresh")))


def run_load_facts(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.at(spark, folder).raw
    layout = Layout(fresh_folder(spark, "refresh"))
    load_dimensions(spark, raw.catalog, raw.customers, layout)
    return load_facts(spark, raw.order_lines, layout)


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.at(spark, folder).raw
    return full_refresh(spark, raw.catalog, raw.customers, raw.order_lines,
                        Layout(fresh_folder(spark, "refresh")))


def run_partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    enriched = Inputs.at(spark, folder).enriched()
    return partitioned_fact_write(spark, enriched, fresh_folder(spark, "facts_by_month"))


def run_compact_hourly_files(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.at(spark, folder).raw.order_lines
    return compact_hourly_files(spark, raw, fresh_folder(spark, "daily_order_files"))


# -- reference SQL (DuckDB) over the raw tables ------------------------------

LOAD_DIMENSIONS_SQL = f"""
SELECT 'products' AS source, count(*) AS rows_read,
       count(*) - (SELECT count(*) FROM ({PRODUCT_REJECTS_SQL})) AS rows_valid,
       (SELECT count(*) FROM ({PRODUCT_REJECTS_SQL})) AS rows_rejected
FROM product_catalog
UNION ALL
SELECT 'customers', count(*),
       count(*) - (SELECT count(*) FROM ({CUSTOMER_REJECTS_SQL})),
       (SELECT count(*) FROM ({CUSTOMER_REJECTS_SQL}))
FROM customer_master"""

LOAD_FACTS_SQL = f"""
SELECT 'revenue_by_country' AS report, (SELECT count(*) FROM ({REVENUE_BY_COUNTRY_SQL})) AS row_count
UNION ALL SELECT 'price_vs_volume', (SELECT count(*) FROM ({PRICE_VS_VOLUME_SQL}))
UNION ALL SELECT 'top_priced_per_month', (SELECT count(*) FROM ({TOP_PRICED_PER_MONTH_SQL}))"""

FULL_REFRESH_SQL = with_star(f"""
SELECT 'products' AS output, (SELECT count(*) FROM products) AS row_count
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'products_rejected', (SELECT count(*) FROM ({PRODUCT_REJECTS_SQL}))
UNION ALL SELECT 'customers_rejected', (SELECT count(*) FROM ({CUSTOMER_REJECTS_SQL}))
UNION ALL SELECT 'top_countries_by_customers', (SELECT count(*) FROM ({TOP_COUNTRIES_BY_CUSTOMERS_SQL}))
UNION ALL SELECT 'revenue_by_country', (SELECT count(*) FROM ({REVENUE_BY_COUNTRY_SQL}))
UNION ALL SELECT 'price_vs_volume', (SELECT count(*) FROM ({PRICE_VS_VOLUME_SQL}))
UNION ALL SELECT 'top_priced_per_month', (SELECT count(*) FROM ({TOP_PRICED_PER_MONTH_SQL}))""")

PARTITIONED_FACT_WRITE_SQL = with_star("""
SELECT *, CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month
FROM enriched""")

COMPACT_HOURLY_FILES_SQL = with_star("""
SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID, source_file,
       CAST(arrived_at AS DATE) AS arrival_date
FROM lines""")
