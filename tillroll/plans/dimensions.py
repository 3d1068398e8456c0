"""Dimension preparation: validation, rejects, typing and the star join."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import prepare_order_lines, type_products
from tillroll.operators.quality import (
    REJECT_REASON,
    customer_rules,
    first_failed_rule,
    product_rules,
    reject_counts,
    rejected_rows,
)
from tillroll.plans.inputs import Inputs, with_star
from tillroll.settings import fresh_folder
from tillroll.sources import store
from tillroll.sources.csv import read_headed_csv

log = logging.getLogger(__name__)


def product_rejects(catalog: DataFrame) -> DataFrame:
    """Catalog rows that fail validation, raw, with the first failed rule."""
    return rejected_rows(catalog.select("StockCode", "Description", "UnitPrice"), product_rules())


def customer_rejects(customers: DataFrame) -> DataFrame:
    """Customer rows without an id or a country, raw, with the reason."""
    return rejected_rows(customers.select("CustomerID", "Country"), customer_rules())


def reject_summary(catalog: DataFrame, customers: DataFrame) -> DataFrame:
    """Rejected rows per source and reason."""
    return reject_counts({
        "products": product_rejects(catalog),
        "customers": customer_rejects(customers),
    })


def store_dimension(raw: DataFrame, rules, prepare, valid_table: str, reject_table: str,
              source: str) -> tuple:
    """Validate ``raw`` once, store valid rows as Parquet and rejects as CSV.

    Returns the source with its rows read, valid and rejected, which are also
    logged.  Input counts are observed while the valid rows are written, so the
    input is not scanned an extra time for logging.
    """
    tagged = raw.withColumn(REJECT_REASON, first_failed_rule(rules))
    seen = Observation(f"{source}_load")
    tagged = tagged.observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col(REJECT_REASON).isNull(), 1)).alias("rows_valid"),
        F.count(F.col(REJECT_REASON)).alias("rows_rejected"),
    )
    valid = prepare(tagged.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON))
    store.write_parquet(valid, valid_table)
    counts = seen.get
    # Rejects are always written, empty or not, so an earlier run's rejects never linger.
    store.write_csv(tagged.where(F.col(REJECT_REASON).isNotNull()), reject_table)
    log.info("%s: %d rows read, %d valid, %d rejected", source, counts["rows_read"], counts["rows_valid"], counts["rows_rejected"])
    return source, counts["rows_read"], counts["rows_valid"], counts["rows_rejected"]


def _stored_products(spark: SparkSession, folder: str, prepare=lambda df: df) -> tuple[DataFrame, DataFrame]:
    """The valid catalog rows and the rejects, each stored and read back."""
    root = fresh_folder(spark, "products")
    raw = Inputs.at(spark, folder).raw.catalog.select("StockCode", "Description", "UnitPrice")
    store_dimension(raw, product_rules(), prepare, f"{root}/valid", f"{root}/rejected", "products")
    return store.read_parquet(spark, f"{root}/valid"), read_headed_csv(spark, store.latest_snapshot(spark, f"{root}/rejected"))


def _stored_customers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The customer dimension and the rejects, each stored and read back."""
    root = fresh_folder(spark, "customers")
    raw = Inputs.at(spark, folder).raw.customers.select("CustomerID", "Country")
    store_dimension(raw, customer_rules(), lambda df: df, f"{root}/valid", f"{root}/rejected", "customers")
    return store.read_parquet(spark, f"{root}/valid"), read_headed_csv(spark, store.latest_snapshot(spark, f"{root}/rejected"))


def run_validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Valid catalog rows with their raw text unchanged; the others are written aside."""
    return _stored_products(spark, folder)[0]


def run_validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer dimension: rows with both an id and a country, unchanged; the others are written aside."""
    return _stored_customers(spark, folder)[0]


def run_prepare_products(spark: SparkSession, folder: str) -> DataFrame:
    """The stored product dimension: valid catalog rows, description trimmed, price numeric."""
    return _stored_products(spark, folder, lambda df: type_products(df).select("StockCode", "Description", "UnitPrice"))[0]


def run_prepare_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_order_lines(Inputs.at(spark, folder).raw.order_lines)


def run_product_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected catalog rows with the reason, as read back from the quarantine files."""
    return _stored_products(spark, folder)[1]


def run_customer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected customer rows with the reason, as read back from the quarantine files."""
    return _stored_customers(spark, folder)[1]


def run_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.at(spark, folder).raw
    return reject_summary(raw.catalog, raw.customers)


def run_enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines with unit price, revenue and country; unmatched lines kept."""
    return Inputs.at(spark, folder).enriched()


# -- reference SQL (DuckDB) over the raw tables ------------------------------

VALIDATE_PRODUCTS_SQL = """
SELECT StockCode, Description, UnitPrice FROM product_catalog
WHERE StockCode IS NOT NULL AND regexp_matches(StockCode, '^[0-9]') AND Description IS NOT NULL"""

VALIDATE_CUSTOMERS_SQL = """
SELECT CustomerID, Country FROM customer_master WHERE CustomerID IS NOT NULL AND Country IS NOT NULL"""

PREPARE_PRODUCTS_SQL = with_star("SELECT StockCode, Description, UnitPrice FROM products")

PREPARE_ORDER_LINES_SQL = with_star(
    "SELECT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID FROM lines")

_PRODUCT_REASON_SQL = """CASE WHEN StockCode IS NULL THEN 'missing_stock_code'
     WHEN NOT regexp_matches(StockCode, '^[0-9]') THEN 'stock_code_not_digit'
     WHEN Description IS NULL THEN 'missing_description' END"""

_CUSTOMER_REASON_SQL = """CASE WHEN CustomerID IS NULL THEN 'missing_customer_id'
     WHEN Country IS NULL THEN 'missing_country' END"""

PRODUCT_REJECTS_SQL = f"""
SELECT * FROM (SELECT StockCode, Description, UnitPrice, {_PRODUCT_REASON_SQL} AS reject_reason
               FROM product_catalog) WHERE reject_reason IS NOT NULL"""

CUSTOMER_REJECTS_SQL = f"""
SELECT * FROM (SELECT CustomerID, Country, {_CUSTOMER_REASON_SQL} AS reject_reason
               FROM customer_master) WHERE reject_reason IS NOT NULL"""

REJECT_SUMMARY_SQL = f"""
SELECT 'products' AS source, reject_reason, count(*) AS rejected_rows
FROM ({PRODUCT_REJECTS_SQL}) GROUP BY reject_reason
UNION ALL
SELECT 'customers' AS source, reject_reason, count(*) AS rejected_rows
FROM ({CUSTOMER_REJECTS_SQL}) GROUP BY reject_reason"""

ENRICHED_ORDER_LINES_SQL = with_star("SELECT * FROM enriched")

