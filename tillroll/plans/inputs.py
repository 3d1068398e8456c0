"""The prepared inputs shared by the reports of one folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.conform import (
    customer_dimension,
    prepare_order_lines,
    product_dimension,
    type_order_lines,
)
from tillroll.operators.star import enrich_order_lines
from tillroll.sources.tables import RawTables


@dataclass
class Inputs:
    """Typed order lines and the two dimensions, derived from raw tables."""

    raw: RawTables

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(RawTables.at(spark, folder))

    @property
    def lines(self) -> DataFrame:
        """The five typed order-line columns."""
        return prepare_order_lines(self.raw.order_lines)

    @property
    def lines_with_feed(self) -> DataFrame:
        """Typed lines with ``source_file`` and ``arrived_at`` kept."""
        return type_order_lines(self.raw.order_lines)

    @cached_property
    def products(self) -> DataFrame:
        return product_dimension(self.raw.catalog)

    @cached_property
    def customers(self) -> DataFrame:
        return customer_dimension(self.raw.customers)

    def enriched(self) -> DataFrame:
        return enrich_order_lines(self.lines, self.products, self.customers)


# -- reference SQL (DuckDB) --------------------------------------------------
# The same inputs in plain SQL over the raw tables, used by the tests as an
# independent statement of what each report returns.

TYPED_QUANTITY_SQL = r"""CASE WHEN regexp_matches(Quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$')
  THEN TRY_CAST(CASE WHEN regexp_extract(Quantity, '^\s*([+-]?\d*)', 1) IN ('', '+', '-') THEN '0'
                     ELSE regexp_extract(Quantity, '^\s*([+-]?\d*)', 1) END AS INTEGER) END"""

TYPED_INVOICE_TIME_SQL = r"""CASE WHEN regexp_matches(InvoiceDate, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$')
  THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END"""

TYPED_PRICE_SQL = r"""TRY_CAST(NULLIF(regexp_extract(UnitPrice, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$', 1), '') AS DOUBLE)"""

#: CTEs ``lines`` (typed order lines, raw feed columns kept), ``products``,
#: ``customers`` and ``enriched`` (the star join).
STAR_CTES_SQL = f"""
lines AS (
  SELECT InvoiceNo, StockCode, {TYPED_QUANTITY_SQL} AS Quantity,
         {TYPED_INVOICE_TIME_SQL} AS InvoiceDate, CustomerID, source_file, arrived_at
  FROM invoice_lines),
products AS (
  SELECT StockCode, trim(Description, ' ') AS Description, {TYPED_PRICE_SQL} AS UnitPrice
  FROM product_catalog
  WHERE StockCode IS NOT NULL AND regexp_matches(StockCode, '^[0-9]') AND Description IS NOT NULL),
customers AS (
  SELECT CustomerID, Country FROM customer_master
  WHERE CustomerID IS NOT NULL AND Country IS NOT NULL),
enriched AS (
  SELECT l.InvoiceNo, l.StockCode, l.Quantity, l.InvoiceDate, l.CustomerID,
         p.UnitPrice, l.Quantity * p.UnitPrice AS Revenue, c.Country
  FROM lines l
  LEFT JOIN products p ON l.StockCode = p.StockCode
  LEFT JOIN customers c ON l.CustomerID = c.CustomerID)
"""


def with_star(select_sql: str) -> str:
    """A full DuckDB query: the star CTEs followed by ``select_sql``'s CTEs/select."""
    body = select_sql.strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {STAR_CTES_SQL.strip()},\n{body[15:]}"
    if body.upper().startswith("WITH "):
        return f"WITH {STAR_CTES_SQL.strip()},\n{body[5:]}"
    return f"WITH {STAR_CTES_SQL.strip()}\n{body}"
