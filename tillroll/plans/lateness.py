"""How late lines arrive, and what an hourly stream with a watermark keeps.

:func:`hourly_units_with_watermark` evaluates, over stored lines, exactly
what the streaming job :func:`tillroll.streaming.jobs.hourly_units_stream`
keeps when each trigger holds one arrival hour: the watermark of an hour is
the latest invoice time of all earlier hours minus the allowed lateness.
Only one row per arrival hour is ever ordered, so the replay scales with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.conform import type_order_lines
from tillroll.plans.inputs import Inputs, with_star


def hourly_units_with_watermark(typed_lines: DataFrame, lateness_hours: int = 24) -> DataFrame:
    lines = typed_lines.withColumn("_batch", F.date_trunc("hour", "arrived_at"))
    per_batch = lines.groupBy("_batch").agg(F.max("InvoiceDate").alias("_latest"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "_batch",
        (F.max("_latest").over(earlier) - F.make_interval(hours=F.lit(lateness_hours))).alias("_watermark"),
    )
    judged = lines.join(marks, "_batch", "left")
    kept = judged.where(
        F.col("InvoiceDate").isNotNull()
        & (F.col("_watermark").isNull() | (F.col("InvoiceDate") >= F.col("_watermark")))
    )
    return kept.groupBy(F.date_trunc("hour", "InvoiceDate").alias("window_start")).agg(
        F.count("*").alias("line_rows"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def late_line_impact(typed_lines: DataFrame, products: DataFrame, late_minutes: int = 1440) -> DataFrame:
    """Per invoice month: net revenue, the part that arrived late, and its share.

    A line is late when it arrived more than ``late_minutes`` after its
    invoice time.  Monthly reports closed before late lines arrive miss this
    revenue, so the share sizes the restatements a month needs.
    """
    from tillroll.functions.typing import calendar_month, calendar_year
    from tillroll.plans.sales import revenue_once

    dated = typed_lines.where(F.col("InvoiceDate").isNotNull())
    late = (F.unix_seconds("arrived_at") - F.unix_seconds("InvoiceDate")) > late_minutes * 60
    priced = revenue_once(dated.withColumn("_late", late), products)
    monthly = priced.groupBy(calendar_year().alias("Year"), calendar_month().alias("Month")).agg(
        F.count("*").alias("line_rows"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).cast("double").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("Revenue"))), F.lit(0.0)).cast("double").alias("late_revenue"),
    )
    return monthly.withColumn(
        "late_share",
        F.when(F.col("revenue") != 0, F.col("late_revenue") / F.col("revenue")).cast("double"),
    )


def run_late_line_impact(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return late_line_impact(i.lines_with_feed, i.products)


def run_stream_hourly_units_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows of what an hourly-triggered stream keeps under a 24-hour watermark."""
    return hourly_units_with_watermark(type_order_lines(Inputs.at(spark, folder).raw.order_lines))


LATE_LINE_IMPACT_SQL = with_star("""
WITH t AS (
  SELECT l.InvoiceDate, l.Quantity * p.UnitPrice AS Revenue,
         epoch(l.arrived_at) - epoch(l.InvoiceDate) > 1440 * 60 AS late, l.rid
  FROM (SELECT *, row_number() OVER () AS rid FROM lines WHERE InvoiceDate IS NOT NULL) l
  LEFT JOIN products p ON l.StockCode = p.StockCode)
SELECT CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       count(DISTINCT rid) AS line_rows, count(DISTINCT rid) FILTER (WHERE late) AS late_rows,
       coalesce(sum(Revenue), 0.0) AS revenue,
       coalesce(sum(Revenue) FILTER (WHERE late), 0.0) AS late_revenue,
       CASE WHEN coalesce(sum(Revenue), 0.0) <> 0
            THEN coalesce(sum(Revenue) FILTER (WHERE late), 0.0) / sum(Revenue) END AS late_share
FROM t GROUP BY 1, 2""")

STREAM_HOURLY_UNITS_WATERMARK_SQL = with_star("""
WITH b AS (SELECT *, date_trunc('hour', arrived_at) AS batch FROM lines),
per_batch AS (SELECT batch, max(InvoiceDate) AS latest FROM b GROUP BY batch),
marks AS (
  SELECT batch, max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 24 HOUR AS wm
  FROM per_batch)
SELECT date_trunc('hour', b.InvoiceDate) AS window_start, count(*) AS line_rows,
       CAST(coalesce(sum(b.Quantity), 0) AS BIGINT) AS units
FROM b JOIN marks m ON b.batch = m.batch
WHERE b.InvoiceDate IS NOT NULL AND (m.wm IS NULL OR b.InvoiceDate >= m.wm)
GROUP BY 1""")
