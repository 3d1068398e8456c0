"""Star joins of order lines to the product and customer dimensions.

Keys match as exact text and NULL never matches.  A repeated dimension key
multiplies the fact rows it matches; that is the documented meaning of the
catalog (one line priced once per catalog row), not something to hide.

Joins are left to Spark, which sees the real size of a dimension when it
runs: a small one is broadcast, and with a large one hot keys such as a
wholesale customer are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_revenue(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Quantity times unit price; NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q * p).cast("double")


ENRICHED_COLUMNS = (
    "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID",
    "UnitPrice", "Revenue", "Country",
)


def price_lines(lines: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Typed lines with ``UnitPrice`` and ``Revenue`` from the product dimension."""
    priced = lines.join(products.select("StockCode", "UnitPrice"), "StockCode", how)
    return priced.withColumn("Revenue", line_revenue())


def attach_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines with the customer's ``Country``; NULL for guests and unknown ids."""
    return lines.join(customers.select("CustomerID", "Country"), "CustomerID", "left")


def enrich_order_lines(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed lines joined to both dimensions, unmatched lines kept."""
    extra = [c for c in lines.columns if c not in ENRICHED_COLUMNS]
    star = attach_country(price_lines(lines, products), customers)
    return star.select(*ENRICHED_COLUMNS, *extra)
