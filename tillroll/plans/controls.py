"""Checks on money: refunds without purchase, revenue counted twice, and the products that earn most of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.typing import is_credit, is_sale
from tillroll.operators.conform import ORDER_LINE_COLUMNS, type_order_lines
from tillroll.operators.ranking import total_before
from tillroll.plans.inputs import TYPED_INVOICE_TIME_SQL, TYPED_QUANTITY_SQL, Inputs, with_star

#: Parts of total revenue that products of class A, and of A and B together, bring.
A_SHARE, B_SHARE = 0.8, 0.95


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines, each once however often it was delivered, with the number of its ``deliveries``.

    Deliveries are the same line if their raw text agrees in every field.
    """
    return type_order_lines(raw.groupBy(*ORDER_LINE_COLUMNS).agg(F.count("*").alias("deliveries")))


def excess_credits(lines: DataFrame) -> DataFrame:
    """Units credited beyond what a customer had bought of a product by then.

    ``lines`` are typed and distinct.  Each customer and product has a
    balance: sales add to it, credits take from it but never below 0, and
    what they can't take is excess.  At equal times sales count first.  The
    excess of all credits equals the lowest point that the plain running sum
    reaches below 0, so one window does the work.  Lines are summed by
    minute first, which bounds a group by the time span, not by the sales.
    """
    units = F.col("Quantity").cast("bigint")
    bought, credited = F.when(is_sale() & (units > 0), units), F.when(is_credit() & (units < 0), -units)
    known = lines.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & F.coalesce(bought, credited).isNotNull())
    keys = ["CustomerID", "StockCode"]
    times = known.groupBy(*keys, "InvoiceDate").agg(
        F.coalesce(F.sum(bought), F.lit(0)).alias("bought"), F.sum(credited).alias("credited"))
    so_far = Window.partitionBy(*keys).orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("bought") - F.coalesce("credited", F.lit(0))).over(so_far)
    return times.withColumn("balance", balance).groupBy(*keys).agg(
        F.sum("bought").alias("bought_units"), F.sum("credited").alias("credited_units"),
        F.greatest(-F.min("balance"), F.lit(0)).cast("bigint").alias("excess_units"),
    ).where(F.col("credited_units").isNotNull())


def revenue_overstatement(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue per country as reported, and with every order line counted once.

    ``lines`` are distinct, with their number of ``deliveries``.  The report
    multiplies a line by its deliveries, its catalog rows and its customer's
    rows.  ``single_revenue`` prices it once, at the mean of its prices, and
    shares it among the countries of its customer.  Prices and countries are
    counted before the joins, so that neither repeats more lines than a
    customer has countries.
    """
    prices = products.groupBy("StockCode").agg(F.sum("UnitPrice").alias("prices"), F.avg("UnitPrice").alias("mean_price"))
    countries = customers.groupBy("CustomerID", "Country").agg(F.count("*").alias("rows"))
    countries = countries.withColumn("part", F.col("rows") / F.sum("rows").over(Window.partitionBy("CustomerID")))
    once = lines.join(prices, "StockCode", "left").join(countries, "CustomerID", "left")
    rows, part = F.coalesce("rows", F.lit(1)), F.coalesce("part", F.lit(1.0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return once.groupBy("Country").agg(
        total(F.col("Quantity") * F.col("prices") * F.col("deliveries") * rows).alias("TotalRevenue"),
        total(F.col("Quantity") * F.col("mean_price") * part).alias("single_revenue"))


def product_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product's revenue and its class.

    ``share_above`` is the part of total revenue that better selling products
    bring: A below 80%, B below 95%, else C.  Products that brought nothing
    are C.  Amounts are summed in whole cents, so that the order of rows
    can't move a product at a border.
    """
    codes = products.groupBy("StockCode").agg(F.sum("UnitPrice").alias("prices"))
    units = lines.groupBy("StockCode").agg(F.sum("Quantity").alias("units"))
    cents = F.coalesce(F.round(F.col("units") * F.col("prices") * 100), F.lit(0.0)).cast("bigint")
    earned = codes.join(units, "StockCode", "left").select("StockCode", cents.alias("cents"))
    earning = total_before(earned.where("cents > 0").withColumn("rank_key", -F.col("cents")), "rank_key", "cents", "above")
    whole = earning.agg(F.sum("cents")).first()[0]
    share = F.col("above") / F.lit(whole).cast("double")
    # A product that earned nothing stands below all that did.
    every = earning.select("StockCode", "cents", "above").unionByName(
        earned.where("cents <= 0").withColumn("above", F.lit(whole).cast("bigint")))
    return every.select(
        "StockCode", (F.col("cents") / 100).alias("revenue"), share.alias("share_above"),
        F.when(F.col("cents") <= 0, "C").when(share < A_SHARE, "A").when(share < B_SHARE, "B").otherwise("C").alias("abc_class"))


def run_excess_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds that exceed earlier purchases, per customer and product with a credit."""
    return excess_credits(distinct_lines(Inputs.at(spark, folder).raw.order_lines))


def run_revenue_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each country's reported revenue comes from repeated rows."""
    inputs = Inputs.at(spark, folder)
    return revenue_overstatement(distinct_lines(inputs.raw.order_lines), inputs.products, inputs.customers)


def run_product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class A, B or C of every catalog product."""
    inputs = Inputs.at(spark, folder)
    return product_abc_classes(inputs.lines, inputs.products)


# -- reference SQL (DuckDB) --------------------------------------------------

EXCESS_CREDITS_SQL = f"""
WITH typed AS (
  SELECT InvoiceNo LIKE 'C%' AS credit, StockCode, {TYPED_QUANTITY_SQL} AS q, {TYPED_INVOICE_TIME_SQL} AS t, CustomerID
  FROM (SELECT DISTINCT InvoiceNo, StockCode, Quantity, InvoiceDate, CustomerID FROM invoice_lines)),
moves AS (
  SELECT *, sum(q) OVER (PARTITION BY CustomerID, StockCode ORDER BY t, credit, q ROWS UNBOUNDED PRECEDING) AS balance
  FROM typed WHERE CustomerID IS NOT NULL AND t IS NOT NULL AND ((credit AND q < 0) OR (NOT credit AND q > 0)))
SELECT CustomerID, StockCode, coalesce(sum(q) FILTER (NOT credit), 0)::BIGINT AS bought_units,
       -sum(q) FILTER (credit)::BIGINT AS credited_units, greatest(0, -min(balance))::BIGINT AS excess_units
FROM moves GROUP BY ALL HAVING bool_or(credit)"""

REVENUE_OVERSTATEMENT_SQL = with_star(f"""
WITH raw AS (
  SELECT *, Quantity AS q, InvoiceDate AS d, {TYPED_QUANTITY_SQL} AS units FROM invoice_lines),
star AS (
  SELECT Country, units * UnitPrice AS Revenue,
         count(units * UnitPrice) OVER (PARTITION BY InvoiceNo, r.StockCode, q, d, r.CustomerID) AS m
  FROM raw r LEFT JOIN products p ON r.StockCode = p.StockCode LEFT JOIN customers c ON r.CustomerID = c.CustomerID)
SELECT Country, coalesce(sum(Revenue), 0) AS TotalRevenue, coalesce(sum(Revenue / m) FILTER (m > 0), 0) AS single_revenue
FROM star GROUP BY Country""")

PRODUCT_ABC_CLASSES_SQL = with_star("""
WITH sums AS (
  SELECT p.StockCode, coalesce(round(sum(l.Quantity * p.UnitPrice), 2), 0) AS revenue
  FROM products p LEFT JOIN lines l ON l.StockCode = p.StockCode GROUP BY p.StockCode),
shares AS (
  SELECT *, coalesce(sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 0.001 PRECEDING), 0)
            / nullif(sum(greatest(revenue, 0)) OVER (), 0) AS share_above
  FROM sums)
SELECT StockCode, revenue, share_above,
       CASE WHEN revenue <= 0 THEN 'C' WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares""")
