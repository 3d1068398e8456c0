"""Typing of raw order lines and catalog rows.

Both preparations keep every row and are idempotent: a column that already
has its target type is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.typing import (
    parse_invoice_time,
    parse_price,
    parse_quantity,
    trim_spaces,
)
from tillroll.operators.quality import customer_rules, product_rules, valid_rows

ORDER_LINE_COLUMNS = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")


def _typed_as(df: DataFrame, name: str, kind: type) -> bool:
    return isinstance(df.schema[name].dataType, kind)


def type_order_lines(df: DataFrame) -> DataFrame:
    """Quantity to int and InvoiceDate to timestamp; other columns untouched.

    Extra columns such as ``source_file`` are carried along.
    """
    changes = {}
    if not _typed_as(df, "Quantity", T.IntegerType):
        changes["Quantity"] = parse_quantity("Quantity")
    if not _typed_as(df, "InvoiceDate", T.TimestampType):
        changes["InvoiceDate"] = parse_invoice_time("InvoiceDate")
    for key in ("InvoiceNo", "StockCode", "CustomerID"):
        if not _typed_as(df, key, T.StringType):
            changes[key] = F.col(key).cast("string")
    return df.withColumns(changes) if changes else df


def prepare_order_lines(df: DataFrame) -> DataFrame:
    """The five typed order-line columns, one row per raw line."""
    return type_order_lines(df).select(*ORDER_LINE_COLUMNS)


def type_products(df: DataFrame) -> DataFrame:
    """Description trimmed of outer spaces and UnitPrice to double."""
    changes = {"Description": trim_spaces("Description")}
    if not _typed_as(df, "UnitPrice", T.DoubleType):
        changes["UnitPrice"] = parse_price("UnitPrice")
    if not _typed_as(df, "StockCode", T.StringType):
        changes["StockCode"] = F.col("StockCode").cast("string")
    return df.withColumns(changes)


def product_dimension(catalog: DataFrame) -> DataFrame:
    """Valid catalog rows, typed: the table every StockCode join uses."""
    return type_products(valid_rows(catalog, product_rules())).select(
        "StockCode", "Description", "UnitPrice"
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Valid customer rows, unchanged: the table every CustomerID join uses."""
    return valid_rows(customers, customer_rules()).select("CustomerID", "Country")
