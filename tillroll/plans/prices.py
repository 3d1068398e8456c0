"""Prices that change over time: what a line was worth, and which prices fell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.typing import is_sale, parse_price
from tillroll.operators.conform import prepare_order_lines
from tillroll.operators.ranking import top_n_per_group
from tillroll.plans.inputs import TYPED_PRICE_SQL, Inputs, with_star
from tillroll.settings import fresh_folder
from tillroll.sources import store
from tillroll.sources.tables import read_table


def typed_price_updates(updates: DataFrame) -> DataFrame:
    """Updates that name a product and a readable price."""
    typed = updates.select("change_id", "valid_from", "StockCode", parse_price("UnitPrice").alias("UnitPrice"))
    return typed.where(F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull())


def price_periods(updates: DataFrame) -> DataFrame:
    """One row per product and price: in force from ``valid_from`` until before ``valid_until`` (NULL: still).

    Of several updates for one day, the one sent last counts.
    """
    daily = updates.groupBy("StockCode", "valid_from").agg(F.max_by("UnitPrice", "change_id").alias("UnitPrice"))
    return daily.withColumn("valid_until", F.lead("valid_from").over(Window.partitionBy("StockCode").orderBy("valid_from")))


def lines_at_valid_price(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Typed order lines with the price in force on their invoice date, and their revenue at it.

    Periods of a product do not overlap, so a line meets one at most and none
    is repeated.  Lines without a date or a price in force keep NULL.  Lines
    are joined by product and month, so that each is compared only with the
    few prices of its own month.
    """
    latest = F.to_date(F.lit(lines.agg(F.max("InvoiceDate")).first()[0]))
    last_day = F.least(F.date_sub("valid_until", 1), latest)  # that of a price still in force is the latest line's
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH"))
    periods = price_periods(updates).withColumnRenamed("StockCode", "code").where(F.col("valid_from") <= last_day)
    periods = periods.withColumn("price_month", F.explode(months))
    day = F.to_date("InvoiceDate")
    in_force = (
        (F.col("StockCode") == F.col("code")) & (F.trunc("InvoiceDate", "month") == F.col("price_month"))
        & (day >= F.col("valid_from")) & (F.col("valid_until").isNull() | (day < F.col("valid_until")))
    )
    return lines.join(periods, in_force, "left").select(
        *lines.columns, "UnitPrice", "valid_from", (F.col("Quantity") * F.col("UnitPrice")).alias("Revenue"))


def price_elasticity(priced: DataFrame) -> DataFrame:
    """How the daily units of each product respond to its price: the slope of ln(units) over ln(price).

    ``priced`` are order lines at the price of their day.  Sales with a
    quantity and price above 0 count.  Returns ``StockCode``, ``sale_days``,
    ``price_points`` (different prices) and ``elasticity``, NULL for products
    that never changed their price.
    """
    sales = priced.where(is_sale() & F.col("InvoiceDate").isNotNull() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    days = sales.groupBy("StockCode", F.to_date("InvoiceDate").alias("day")).agg(
        F.sum("Quantity").alias("units"), F.max("UnitPrice").alias("price"))
    return days.groupBy("StockCode").agg(
        F.count("*").alias("sale_days"), F.count_distinct("price").alias("price_points"),
        F.regr_slope(F.log("units"), F.log("price")).alias("slope"),
    ).select("StockCode", "sale_days", "price_points", F.when(F.col("price_points") > 1, F.col("slope")).alias("elasticity"))


def price_drops(updates: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products whose price fell most in each month, against the end of the month before.

    A price can only differ from that of the month before if an update fell
    into the month, so the last update of each product and month is enough.
    """
    month = F.trunc("valid_from", "month")
    last = updates.groupBy("StockCode", month.alias("month")).agg(
        F.max_by("UnitPrice", F.struct("valid_from", "change_id")).alias("new_price"))
    earlier = F.lag("new_price").over(Window.partitionBy("StockCode").orderBy("month"))
    drops = last.withColumn("old_price", earlier).withColumn("price_drop", F.round(F.col("old_price") - F.col("new_price"), 2))
    top = top_n_per_group(drops.where("price_drop > 0"), ["month"], [F.desc("price_drop"), F.asc("StockCode")], n)
    return top.select(F.year("month").alias("Year"), F.month("month").alias("Month"), "rank", "StockCode", "old_price", "new_price", "price_drop")


def run_order_lines_at_valid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line at the price in force on its date, so that later price changes leave past revenue alone."""
    lines = prepare_order_lines(Inputs.at(spark, folder).raw.order_lines)
    return lines_at_valid_price(lines, typed_price_updates(read_table(spark, folder, "price_updates")))


def run_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Price elasticity of every product sold."""
    return price_elasticity(run_order_lines_at_valid_price(spark, folder))


def run_top_price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest price drops of each month, as stored in a single file."""
    report = f"{fresh_folder(spark, 'price-drops')}/report"
    store.write_parquet(price_drops(typed_price_updates(read_table(spark, folder, "price_updates"))), report, files=1)
    return store.read_parquet(spark, report)


# -- reference SQL (DuckDB) --------------------------------------------------

_UPDATES_SQL = f"""updates AS (
  SELECT * FROM (SELECT change_id, valid_from, StockCode, {TYPED_PRICE_SQL} AS UnitPrice FROM price_updates)
  WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL)"""

ORDER_LINES_AT_VALID_PRICE_SQL = with_star(f"""
WITH {_UPDATES_SQL},
daily AS (SELECT StockCode, valid_from, arg_max(UnitPrice, change_id) AS UnitPrice FROM updates GROUP BY ALL)
SELECT l.InvoiceNo, l.StockCode, l.Quantity, l.InvoiceDate, l.CustomerID,
       d.UnitPrice, d.valid_from, l.Quantity * d.UnitPrice AS Revenue
FROM lines l ASOF LEFT JOIN daily d ON l.StockCode = d.StockCode AND CAST(l.InvoiceDate AS DATE) >= d.valid_from""")

PRICE_ELASTICITY_SQL = f"""
WITH days AS (
  SELECT StockCode, CAST(InvoiceDate AS DATE) AS day, ln(sum(Quantity)) AS u, any_value(UnitPrice) AS price
  FROM ({ORDER_LINES_AT_VALID_PRICE_SQL})
  WHERE InvoiceNo NOT LIKE 'C%' AND InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 GROUP BY ALL),
centred AS (SELECT *, u - avg(u) OVER product AS y, ln(price) - avg(ln(price)) OVER product AS x FROM days WINDOW product AS (PARTITION BY StockCode))
SELECT StockCode, count(*) AS sale_days, count(DISTINCT price) AS price_points,
       CASE WHEN count(DISTINCT price) > 1 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY StockCode"""

TOP_PRICE_DROPS_SQL = f"""
WITH {_UPDATES_SQL},
months AS (SELECT DISTINCT date_trunc('month', valid_from)::DATE AS m FROM updates),
prices AS (
  SELECT m, StockCode,
         arg_max(UnitPrice, (valid_from, change_id)) FILTER (valid_from < m) AS old_price,
         arg_max(UnitPrice, (valid_from, change_id)) AS new_price
  FROM months JOIN updates ON valid_from < m + INTERVAL 1 MONTH GROUP BY ALL),
drops AS (
  SELECT *, round(old_price - new_price, 2) AS price_drop,
         row_number() OVER (PARTITION BY m ORDER BY round(old_price - new_price, 2) DESC, StockCode) AS rank
  FROM prices WHERE round(old_price - new_price, 2) > 0)
SELECT year(m)::INT AS Year, month(m)::INT AS Month, rank::INT AS rank, StockCode, old_price, new_price, price_drop
FROM drops WHERE rank <= 3"""
