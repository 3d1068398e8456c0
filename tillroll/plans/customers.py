"""Customer behaviour: RFM, purchase history, gaps, cohorts and segments.

Most reports use sale lines only (invoice numbers not starting with ``C``)
with a known customer and a parsable invoice time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.typing import calendar_month, calendar_year, is_sale
from tillroll.plans.inputs import Inputs, with_star
from tillroll.plans.sales import revenue_once
from tillroll.settings import shared_root


def dated_sales(lines: DataFrame) -> DataFrame:
    """Sale lines with a known customer and a parsable invoice time."""
    return lines.where(
        is_sale() & F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
    )


def latest_invoice_time(lines: DataFrame):
    """The latest parsable invoice time of all lines (one small aggregate)."""
    return lines.agg(F.max("InvoiceDate")).first()[0]


def customer_rfm(lines: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    ``as_of`` defaults to the latest invoice time in the data.  Monetary
    value nets credits; lines without a catalog price add nothing.
    """
    if as_of is None:
        as_of = latest_invoice_time(lines)
    known = revenue_once(lines.where(F.col("CustomerID").isNotNull()), products)
    sale = is_sale()
    per_customer = known.groupBy("CustomerID").agg(
        F.max(F.when(sale, F.col("InvoiceDate"))).alias("last_purchase"),
        F.count_distinct(F.when(sale, F.col("InvoiceNo"))).alias("frequency"),
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).cast("double").alias("monetary"),
    ).where(F.col("last_purchase").isNotNull())
    recency = F.floor(
        (F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds("last_purchase")) / 86400
    ).cast("int")
    return per_customer.select(
        "CustomerID", "last_purchase", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_first_last_purchase(lines: DataFrame) -> DataFrame:
    """First and last purchase, invoices and active months per customer."""
    month_key = calendar_year() * 100 + calendar_month()
    return dated_sales(lines).groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct(month_key).alias("active_months"),
    )


def inter_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Hours between each sale invoice and the customer's previous one.

    Invoices are ordered per customer by time, then invoice number.  To keep
    a very active customer from landing in one task, the ordering window
    runs per (customer, day); the first invoice of a day takes its
    predecessor from the last invoice of the customer's previous active
    day, found with a second, much smaller window over one row per day.
    """
    invoices = dated_sales(lines).groupBy("CustomerID", "InvoiceNo").agg(
        F.min("InvoiceDate").alias("invoice_time")
    ).withColumn("_day", F.to_date("invoice_time"))
    in_day = Window.partitionBy("CustomerID", "_day").orderBy("invoice_time", "InvoiceNo")
    invoices = invoices.withColumns({
        "_prev_no": F.lag("InvoiceNo").over(in_day),
        "_prev_t": F.lag("invoice_time").over(in_day),
    })
    last_of_day = invoices.groupBy("CustomerID", "_day").agg(
        F.max_by(F.struct("InvoiceNo", "invoice_time"), F.struct("invoice_time", "InvoiceNo")).alias("_last")
    )
    by_day = Window.partitionBy("CustomerID").orderBy("_day")
    carried = last_of_day.select(
        "CustomerID", "_day", F.lag("_last").over(by_day).alias("_carry")
    )
    joined = invoices.join(carried, ["CustomerID", "_day"], "left")
    prev_no = F.coalesce(F.col("_prev_no"), F.col("_carry.InvoiceNo"))
    prev_t = F.coalesce(F.col("_prev_t"), F.col("_carry.invoice_time"))
    gap = (F.unix_micros("invoice_time") - F.unix_micros(prev_t)) / 3.6e9
    return joined.select(
        "CustomerID", "InvoiceNo", "invoice_time",
        prev_no.alias("prev_invoice"), gap.cast("double").alias("gap_hours"),
    )


def _active_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, month index) of dated sale lines, with the first month."""
    months = dated_sales(lines).select(
        "CustomerID", (calendar_year() * 12 + calendar_month() - 1).alias("_m")
    ).distinct()
    first = months.groupBy("CustomerID").agg(F.min("_m").alias("_first"))
    return months.join(first, "CustomerID")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active N months later."""
    active = _active_months(lines).withColumn("months_since", (F.col("_m") - F.col("_first")).cast("int"))
    counts = active.groupBy("_first", "months_since").agg(F.count("*").alias("active_customers"))
    sizes = active.where(F.col("months_since") == 0).groupBy("_first").agg(
        F.count("*").alias("cohort_size")
    )
    return counts.join(sizes, "_first").select(
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def new_vs_returning_customers(lines: DataFrame) -> DataFrame:
    """Per month: first-time buyers and buyers seen in an earlier month."""
    active = _active_months(lines)
    return active.groupBy("_m").agg(
        F.count(F.when(F.col("_m") == F.col("_first"), True)).alias("new_customers"),
        F.count(F.when(F.col("_m") > F.col("_first"), True)).alias("returning_customers"),
    ).select(
        F.floor(F.col("_m") / 12).cast("int").alias("Year"),
        (F.col("_m") % 12 + 1).cast("int").alias("Month"),
        "new_customers", "returning_customers",
    )


def distinct_products_per_customer(lines: DataFrame) -> DataFrame:
    """Distinct codes and sale lines per known customer."""
    sales = lines.where(is_sale() & F.col("CustomerID").isNotNull())
    per_code = sales.groupBy("CustomerID", "StockCode").agg(F.count("*").alias("n"))
    return per_code.groupBy("CustomerID").agg(
        F.count("*").alias("distinct_products"), F.sum("n").cast("bigint").alias("sale_rows")
    )


def customer_country_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of each customer's country from the update batches."""
    w = Window.partitionBy("CustomerID").orderBy("batch_day", "change_id")
    nxt = F.lead("batch_day").over(w)
    last = F.lead("change_id").over(w).isNull()
    return updates.where(F.col("CustomerID").isNotNull()).select(
        "change_id", "CustomerID", "Country",
        F.col("batch_day").alias("valid_from"), nxt.alias("valid_to"), last.alias("is_current"),
    )


def customer_segments_kmeans(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over standardised recency, log frequency and log monetary.

    Frequency and spend are long-tailed, so they enter as ``log1p`` (spend
    signed, since credits can make it negative) before standardisation.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = rfm.withColumns({
        "_r": F.col("recency_days").cast("double"),
        "_f": F.log1p(F.col("frequency").cast("double")),
        "_m": F.signum("monetary") * F.log1p(F.abs("monetary")),
    })
    shared_root(rfm.sparkSession)  # checkpoints need a folder
    feats = feats.checkpoint()  # else scaling, clustering and the result each go through all order lines again
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment", maxIter=40),
    ]).fit(feats)
    return model.transform(feats).select(
        "CustomerID", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


# -- runners -----------------------------------------------------------------

def run_customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return customer_rfm(i.lines, i.products)


def run_customer_first_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return customer_first_last_purchase(Inputs.at(spark, folder).lines)


def run_inter_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return inter_purchase_gaps(Inputs.at(spark, folder).lines)


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(Inputs.at(spark, folder).lines)


def run_new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_customers(Inputs.at(spark, folder).lines)


def run_distinct_products_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_products_per_customer(Inputs.at(spark, folder).lines)


def run_customer_country_history(spark: SparkSession, folder: str) -> DataFrame:
    return customer_country_history(Inputs.at(spark, folder).raw.customer_updates)


def run_customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments_kmeans(run_customer_rfm(spark, folder))


# -- reference SQL (DuckDB) over the raw tables ------------------------------

_DATED_SALES_SQL = """dated AS (
  SELECT * FROM lines
  WHERE NOT starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL)"""

CUSTOMER_RFM_SQL = with_star("""
WITH t AS (SELECT max(InvoiceDate) AS T FROM lines),
agg AS (
  SELECT l.CustomerID,
         max(CASE WHEN NOT starts_with(l.InvoiceNo, 'C') THEN l.InvoiceDate END) AS last_purchase,
         count(DISTINCT CASE WHEN NOT starts_with(l.InvoiceNo, 'C') THEN l.InvoiceNo END) AS frequency,
         coalesce(sum(l.Quantity * p.UnitPrice), 0.0) AS monetary
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode
  WHERE l.CustomerID IS NOT NULL GROUP BY l.CustomerID)
SELECT CustomerID, last_purchase,
       CAST(floor((epoch(t.T) - epoch(last_purchase)) / 86400) AS INTEGER) AS recency_days,
       frequency, monetary
FROM agg, t WHERE last_purchase IS NOT NULL""")

CUSTOMER_FIRST_LAST_PURCHASE_SQL = with_star(f"""
WITH {_DATED_SALES_SQL}
SELECT CustomerID, min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase,
       count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT year(InvoiceDate) * 100 + month(InvoiceDate)) AS active_months
FROM dated GROUP BY CustomerID""")

INTER_PURCHASE_GAPS_SQL = with_star(f"""
WITH {_DATED_SALES_SQL},
inv AS (SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS invoice_time FROM dated GROUP BY ALL)
SELECT CustomerID, InvoiceNo, invoice_time,
       lag(InvoiceNo) OVER w AS prev_invoice,
       (epoch(invoice_time) - epoch(lag(invoice_time) OVER w)) / 3600.0 AS gap_hours
FROM inv WINDOW w AS (PARTITION BY CustomerID ORDER BY invoice_time, InvoiceNo)""")

_ACTIVE_MONTHS_SQL = f"""{_DATED_SALES_SQL},
months AS (SELECT DISTINCT CustomerID, year(InvoiceDate) * 12 + month(InvoiceDate) - 1 AS m FROM dated),
firsts AS (SELECT CustomerID, min(m) AS f FROM months GROUP BY CustomerID),
active AS (SELECT months.CustomerID, m, f FROM months JOIN firsts USING (CustomerID))"""

COHORT_RETENTION_SQL = with_star(f"""
WITH {_ACTIVE_MONTHS_SQL},
sizes AS (SELECT f, count(*) AS cohort_size FROM firsts GROUP BY f)
SELECT CAST(a.f // 12 AS INTEGER) AS cohort_year, CAST(a.f % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - a.f AS INTEGER) AS months_since, count(*) AS active_customers,
       s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN sizes s ON a.f = s.f GROUP BY a.f, a.m - a.f, s.cohort_size""")

NEW_VS_RETURNING_CUSTOMERS_SQL = with_star(f"""
WITH {_ACTIVE_MONTHS_SQL}
SELECT CAST(m // 12 AS INTEGER) AS Year, CAST(m % 12 + 1 AS INTEGER) AS Month,
       count(*) FILTER (WHERE m = f) AS new_customers, count(*) FILTER (WHERE m > f) AS returning_customers
FROM active GROUP BY m""")

DISTINCT_PRODUCTS_PER_CUSTOMER_SQL = with_star("""
SELECT CustomerID, count(DISTINCT StockCode) AS distinct_products, count(*) AS sale_rows
FROM lines WHERE NOT starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL GROUP BY CustomerID""")

CUSTOMER_COUNTRY_HISTORY_SQL = """
SELECT change_id, CustomerID, Country, batch_day AS valid_from,
       lead(batch_day) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current
FROM customer_updates WHERE CustomerID IS NOT NULL
WINDOW w AS (PARTITION BY CustomerID ORDER BY batch_day, change_id)"""
