"""Loads that run once for each month of deliveries.

The fact store takes each month's order lines once and keeps them by invoice
month, so that reports restate only the months that a load touched.  The
revenue report is published anew after each month, with the last versions kept
for comparison.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.typing import calendar_month, calendar_year
from tillroll.operators.conform import type_order_lines
from tillroll.operators.star import ENRICHED_COLUMNS, enrich_order_lines
from tillroll.plans.inputs import Inputs, with_star
from tillroll.plans.sales import revenue_parts
from tillroll.settings import fresh_folder
from tillroll.sources import store

LOG_SCHEMA = "load_month date, Year int, Month int, rows_added bigint, revenue_added double, load string"


class FactStore:
    """Order facts by invoice month, loaded in batches that apply once each.

    A batch adds files to the invoice months that it has lines of and leaves
    the others alone.  A log, itself stored in snapshots, names the batches
    that are applied.  Only their files are read, so a load that dies before
    its entry is complete leaves nothing behind that counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """What each batch added to each invoice month, with the name of its files."""
        if store.exists(self.spark, f"{self.root}/log"):
            return store.read_parquet(self.spark, f"{self.root}/log")
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def applied(self) -> set[dt.date]:
        return {r[0] for r in self.log().select("load_month").distinct().collect()}

    def apply(self, load_month: dt.date, facts: DataFrame) -> bool:
        """Add the enriched lines that arrived in ``load_month``; False if that was done before."""
        if load_month in self.applied():
            return False
        load = f"{load_month}-{uuid.uuid4().hex[:8]}"
        dated = facts.select(*ENRICHED_COLUMNS, calendar_year().alias("Year"), calendar_month().alias("Month"))
        path = f"{self.root}/facts/load={load}"
        dated.hint("rebalance", F.col("Year"), F.col("Month")).write.partitionBy("Year", "Month").parquet(path)
        added = self.spark.read.schema(dated.schema).parquet(path).groupBy("Year", "Month").agg(
            F.count("*").alias("rows_added"), F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("revenue_added"))
        entry = added.select(F.lit(load_month).alias("load_month"), "Year", "Month", "rows_added", "revenue_added", F.lit(load).alias("load"))
        store.write_parquet(self.log().unionByName(entry), f"{self.root}/log", label=str(load_month), files=1)
        return True

    def facts(self) -> DataFrame:
        """All facts of applied batches, with ``Year`` and ``Month``, NULL for undated lines."""
        loads = [r[0] for r in self.log().select("load").distinct().collect()]  # one for each month of deliveries
        if not loads:
            raise FileNotFoundError(f"no batch is applied under {self.root}")
        return self.spark.read.option("basePath", f"{self.root}/facts").parquet(*(f"{self.root}/facts/load={x}" for x in loads)).drop("load")

    def report(self) -> DataFrame:
        """For each batch and invoice month it touched: rows added, and rows and revenue of the month afterwards."""
        so_far = Window.partitionBy("Year", "Month").orderBy("load_month")
        return self.log().select(
            "load_month", "Year", "Month", "rows_added", F.sum("rows_added").over(so_far).alias("rows_after"),
            F.sum("revenue_added").over(so_far).alias("revenue_after"))


def by_load_month(order_lines: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """The lines stored by the month they arrived in, as ``load_month``, and these months in order.

    A load then reads its own month's files only.
    """
    path = fresh_folder(order_lines.sparkSession, "deliveries")
    months = order_lines.withColumn("load_month", F.to_date(F.date_trunc("month", "arrived_at")))
    months.hint("rebalance", F.col("load_month")).write.partitionBy("load_month").parquet(path)
    stored = order_lines.sparkSession.read.schema(months.schema).parquet(path)
    return stored, sorted(r[0] for r in stored.select("load_month").distinct().collect())


def load_new_months(facts: FactStore, order_lines: DataFrame, products: DataFrame, customers: DataFrame) -> list[dt.date]:
    """Apply every month of deliveries that ``facts`` does not hold yet, oldest first; returns these months."""
    stored, months = by_load_month(order_lines)
    new = sorted(set(months) - facts.applied())
    for month in new:
        lines = type_order_lines(stored.where(F.col("load_month") == F.lit(month)))
        facts.apply(month, enrich_order_lines(lines, products, customers))
    return new


def publish_revenue_by_month(order_lines: DataFrame, products: DataFrame, customers: DataFrame, reports: store.Publication,
                             keep: int = 12) -> None:
    """Publish revenue by country as of the end of each month of deliveries, and keep the newest versions.

    All lines are read once: what each month's deliveries add to a country is
    summed first, and a version adds up the months so far.
    """
    lines = type_order_lines(order_lines).withColumn("load_month", F.to_date(F.date_trunc("month", "arrived_at")))
    parts = store.stored_step(revenue_parts(lines, products, customers, ["load_month"]), "monthly-revenue")
    for month in sorted(r[0] for r in parts.select("load_month").distinct().collect()):
        so_far = parts.where(F.col("load_month") <= F.lit(month)).groupBy("Country")
        reports.publish(so_far.agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("TotalRevenue")), str(month))
        reports.prune(keep)


def published_versions(reports: store.Publication) -> DataFrame:
    """The rows of all versions that remain, with the ``load_month`` of each."""
    spark = reports.spark
    found = [spark.read.parquet(path).select(F.lit(label).cast("date").alias("load_month"), "Country", "TotalRevenue")
             for label, path in reports.versions().items()]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], "load_month date, Country string, TotalRevenue double"))


def run_incremental_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines month by month into a new fact store; returns what each load changed."""
    inputs = Inputs.at(spark, folder)
    facts = FactStore(spark, fresh_folder(spark, "fact_store"))
    load_new_months(facts, inputs.raw.order_lines, inputs.products, inputs.customers)
    return facts.report()


def run_revenue_report_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve newest monthly versions of revenue by country."""
    inputs = Inputs.at(spark, folder)
    reports = store.Publication(spark, fresh_folder(spark, "revenue_versions"))
    publish_revenue_by_month(inputs.raw.order_lines, inputs.products, inputs.customers, reports)
    return published_versions(reports)


# -- reference SQL (DuckDB) over the raw tables ------------------------------

_ARRIVED_SQL = """arrived AS (
  SELECT CAST(date_trunc('month', l.arrived_at) AS DATE) AS load_month, CAST(year(l.InvoiceDate) AS INTEGER) AS Year,
         CAST(month(l.InvoiceDate) AS INTEGER) AS Month, c.Country, l.Quantity * p.UnitPrice AS Revenue
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode LEFT JOIN customers c ON l.CustomerID = c.CustomerID)"""

INCREMENTAL_FACT_LOAD_SQL = with_star(f"""
WITH {_ARRIVED_SQL}, added AS (
  SELECT load_month, Year, Month, count(*) AS n, coalesce(sum(Revenue), 0) AS r FROM arrived GROUP BY ALL)
SELECT load_month, Year, Month, n AS rows_added, CAST(sum(n) OVER so_far AS BIGINT) AS rows_after, sum(r) OVER so_far AS revenue_after
FROM added WINDOW so_far AS (PARTITION BY Year, Month ORDER BY load_month)""")

REVENUE_REPORT_VERSIONS_SQL = with_star(f"""
WITH {_ARRIVED_SQL}, versions AS (SELECT DISTINCT load_month FROM arrived ORDER BY load_month DESC LIMIT 12)
SELECT v.load_month, a.Country, coalesce(sum(a.Revenue), 0.0) AS TotalRevenue
FROM versions v JOIN arrived a ON a.load_month <= v.load_month GROUP BY v.load_month, a.Country""")
