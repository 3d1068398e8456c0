"""What customers are worth and who will come back, to aim retention spending."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.typing import is_sale
from tillroll.operators.ranking import number_rows
from tillroll.plans.customers import dated_sales, latest_invoice_time
from tillroll.plans.inputs import Inputs, with_star
from tillroll.plans.sales import revenue_once
from tillroll.sources.store import stored_step

YEAR = dt.timedelta(days=365)
#: Days within which a customer counts as having come back.
RETURN_DAYS = 90


# -- customer lifetime value --------------------------------------------------

MEASURES = ("last_sale", "invoices", "revenue")


def _measures(lines: DataFrame, then: dt.datetime) -> DataFrame:
    """Per customer, each measure over all dated lines, and as ``<measure>_then`` over those up to ``then``.

    Lines are summed by invoice first, so that a customer with very many of
    them keeps several tasks busy.
    """
    early, sold_at = F.col("InvoiceDate") <= F.lit(then), F.when(is_sale(), F.col("InvoiceDate"))
    dated = F.when(F.col("InvoiceDate").isNotNull(), F.col("Revenue"))
    invoices = lines.groupBy("CustomerID", "InvoiceNo").agg(
        F.max(sold_at).alias("last"), F.min(sold_at).alias("first"), F.max(F.when(early, sold_at)).alias("last_then"),
        F.sum("Revenue").alias("all"), F.sum(dated).alias("dated"), F.sum(F.when(early, F.col("Revenue"))).alias("then"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return invoices.groupBy("CustomerID").agg(
        F.unix_micros(F.max("last")).alias("last_sale"), F.unix_micros(F.max("last_then")).alias("last_sale_then"),
        F.count("first").alias("invoices"), F.count_if(F.col("first") <= F.lit(then)).alias("invoices_then"),
        F.round(total("dated"), 2).alias("revenue"), F.round(total("then"), 2).alias("revenue_then"),
        total("all").alias("net_revenue"), (total("dated") - total("then")).alias("revenue_since"),
    ).where(F.col("last_sale").isNotNull())


def third_of(customers: DataFrame, measure: str) -> Column:
    """1, 2 or 3: whether no third, a third or two thirds of all customers have a strictly lower ``measure``."""
    count = customers.count()
    places = [-(-count // 3), -(-2 * count // 3)]
    ranked = number_rows(customers.select("CustomerID", measure), [F.col(measure), F.col("CustomerID")], "place")
    limits = {r.place: r[measure] for r in ranked.where(F.col("place").isin(places)).select("place", measure).collect()}
    return sum(((F.col(measure) > F.lit(limits[p])).cast("int") for p in places if p in limits), F.lit(1))


def customer_lifetime_value(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, segment and expected value of the next year for each customer with a dated sale.

    A segment is the thirds a customer falls into by latest sale, number of
    sale invoices and revenue, like ``313``.  Customers of a segment are
    expected to bring what those who were in it a year before the latest
    invoice have brought since; NULL if there were none.
    """
    spark, latest = lines.sparkSession, latest_invoice_time(lines)
    if latest is None:
        return spark.createDataFrame([], "CustomerID string, net_revenue double, segment string, expected_value double")
    known = revenue_once(lines.where(F.col("CustomerID").isNotNull()), products)
    customers = stored_step(_measures(known, latest - YEAR), "customer-measures")
    earlier = customers.where(F.col("last_sale_then").isNotNull())
    segment = F.concat(*(third_of(customers, m).cast("string") for m in MEASURES))
    segment_then = F.concat(*(third_of(earlier, f"{m}_then").cast("string") for m in MEASURES))
    expected = earlier.groupBy(segment_then.alias("segment")).agg(F.avg("revenue_since").alias("expected_value"))
    return customers.withColumn("segment", segment).join(F.broadcast(expected), "segment", "left").select(  # 27 segments at most
        "CustomerID", "net_revenue", "segment", "expected_value")


# -- repeat purchases ---------------------------------------------------------

FEATURES = ("recency", "age", "invoices", "recent_invoices")


def _history(sales: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per customer with a sale up to ``cutoff``: steps of each feature as of then, and whether they ``bought`` in the days after."""
    end = cutoff + dt.timedelta(days=RETURN_DAYS)
    known, after = F.col("first") <= F.lit(cutoff), (F.col("last") > F.lit(cutoff)) & (F.col("next") <= F.lit(end))
    invoices = sales.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"),
        F.max(F.when(F.col("InvoiceDate") <= F.lit(cutoff), F.col("InvoiceDate"))).alias("latest"),
        F.min(F.when(F.col("InvoiceDate") > F.lit(cutoff), F.col("InvoiceDate"))).alias("next"))
    days = lambda c: F.greatest(F.datediff(F.lit(cutoff), c), F.lit(0))
    recent = known & (F.col("latest") > F.lit(cutoff - dt.timedelta(days=RETURN_DAYS)))
    per_customer = invoices.groupBy("CustomerID").agg(
        days(F.max("latest")).alias("recency"), days(F.min("first")).alias("age"), F.count_if(known).alias("invoices"),
        F.count_if(recent).alias("recent_invoices"), F.coalesce(F.bool_or(after), F.lit(False)).alias("bought"))
    step = lambda c: F.floor(2 * F.log2(F.col(c) + 1)).cast("double").alias(c)
    return per_customer.where("invoices > 0").select("CustomerID", "bought", *map(step, FEATURES))


def repeat_purchase_prediction(lines: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Probability, as of ``cutoff``, that a customer buys again within 90 days, and whether they ``bought``.

    The model learns from an earlier cutoff whose 90 days end at this one,
    so nothing after ``cutoff`` influences it.  Features are steps of a
    logarithmic scale: however many customers there are, only the counts of
    their few combinations are left to learn from, and these are exact, so
    that the same lines always give the same model.  Without buyers and
    others to tell apart, everyone gets the share of buyers.
    """
    sales = dated_sales(lines).select("CustomerID", "InvoiceNo", "InvoiceDate")
    if cutoff is None:
        latest = latest_invoice_time(lines)
        cutoff = (latest or dt.datetime(1970, 1, 1)) - dt.timedelta(days=RETURN_DAYS)
    past = _history(sales, cutoff - dt.timedelta(days=RETURN_DAYS)).groupBy("bought", *FEATURES).agg(F.count("*").cast("double").alias("customers"))
    past = stored_step(past.select(F.col("bought").cast("double").alias("label"), "customers", *FEATURES), "purchase-history")
    shares = {r.label: r.n for r in past.groupBy("label").agg(F.sum("customers").alias("n")).collect()}
    now = _history(sales, cutoff)
    if len(shares) < 2:
        return now.select("CustomerID", "bought", F.lit(1.0 if 1.0 in shares else 0.0).alias("probability"))
    assemble = VectorAssembler(inputCols=[*FEATURES], outputCol="features")
    combinations = assemble.transform(past.repartition(1).sortWithinPartitions("label", *FEATURES))
    model = LogisticRegression(weightCol="customers", regParam=0.001).fit(combinations)
    # As a plain expression: the model itself carries the session along, which can't always be sent to the tasks.
    margin = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES)), F.lit(model.intercept))
    return now.select("CustomerID", "bought", (1 / (1 + F.exp(-margin))).alias("probability"))


def run_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value and segment of every customer."""
    inputs = Inputs.at(spark, folder)
    return customer_lifetime_value(inputs.lines, inputs.products)


def run_repeat_purchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Who was likely to buy again in the last 90 days, and who did."""
    return repeat_purchase_prediction(Inputs.at(spark, folder).lines)


# -- reference SQL (DuckDB) over the raw tables ------------------------------

CUSTOMER_LIFETIME_VALUE_SQL = with_star("""
WITH revenue AS (
  SELECT l.CustomerID, l.InvoiceNo, l.InvoiceDate, l.Quantity * p.UnitPrice AS Revenue
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode WHERE l.CustomerID IS NOT NULL),
times AS (
  SELECT 'now' AS period, max(InvoiceDate) AS x FROM lines
  UNION ALL SELECT 'then', max(InvoiceDate) - INTERVAL 365 DAY FROM lines),
measures AS (
  SELECT period, CustomerID, max(InvoiceDate) FILTER (InvoiceNo NOT LIKE 'C%') AS m1,
         count(DISTINCT InvoiceNo) FILTER (InvoiceNo NOT LIKE 'C%') AS m2, round(coalesce(sum(Revenue), 0), 2) AS m3
  FROM revenue JOIN times ON InvoiceDate <= x GROUP BY period, CustomerID HAVING m1 IS NOT NULL),
scores AS (
  SELECT period, CustomerID,
         (1 + 3 * (rank() OVER (PARTITION BY period ORDER BY m1) - 1) // count(*) OVER (PARTITION BY period))::VARCHAR
         || (1 + 3 * (rank() OVER (PARTITION BY period ORDER BY m2) - 1) // count(*) OVER (PARTITION BY period))::VARCHAR
         || (1 + 3 * (rank() OVER (PARTITION BY period ORDER BY m3) - 1) // count(*) OVER (PARTITION BY period))::VARCHAR AS segment
  FROM measures),
since AS (
  SELECT CustomerID, sum(Revenue) AS r FROM revenue JOIN times ON period = 'then' AND InvoiceDate > x GROUP BY CustomerID),
expected AS (
  SELECT segment, avg(coalesce(r, 0)) AS expected_value FROM scores LEFT JOIN since USING (CustomerID) WHERE period = 'then' GROUP BY segment),
net AS (SELECT CustomerID, coalesce(sum(Revenue), 0) AS net_revenue FROM revenue GROUP BY CustomerID)
SELECT CustomerID, net_revenue, segment, expected_value
FROM scores JOIN net USING (CustomerID) LEFT JOIN expected USING (segment) WHERE period = 'now'""")
