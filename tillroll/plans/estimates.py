"""Fast approximate reports, a robust price-outlier scan and a stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.typing import calendar_month, calendar_year
from tillroll.operators.estimates import distinct_count_estimate, quantiles
from tillroll.operators.grouping import dealt_by
from tillroll.operators.ranking import top_k
from tillroll.operators.star import attach_country, price_lines
from tillroll.plans.inputs import Inputs, with_star


def approx_customers_by_country(customers: DataFrame) -> DataFrame:
    """Estimated distinct customers per country (exact for small countries)."""
    return distinct_count_estimate(customers, ["Country"], "CustomerID", alias="approx_customers")


def approx_invoices_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct invoices per customer country (exact for small countries)."""
    with_country = attach_country(lines, customers)
    return distinct_count_estimate(with_country, ["Country"], "InvoiceNo", alias="approx_invoices")


def approx_price_quantiles_by_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of priced lines per month."""
    priced = price_lines(lines.where(F.col("InvoiceDate").isNotNull()), products).where(
        F.col("UnitPrice").isNotNull()
    ).select(calendar_year().alias("Year"), calendar_month().alias("Month"), "UnitPrice")
    return quantiles(priced, ["Year", "Month"], "UnitPrice", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_products(raw_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent codes by line count.

    The per-code count is combined map-side and shuffles one row per code
    and task, so the exact count is as cheap as a sketch here; it is
    reported as the estimate (zero error).
    """
    counts = raw_lines.groupBy("StockCode").agg(F.count("*").cast("double").alias("est_lines"))
    order = [F.col("est_lines").desc(), F.col("StockCode").asc()]
    from pyspark.sql import Window

    return top_k(counts, order, k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "StockCode", "est_lines"
    )


def price_outliers(products: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Dimension rows whose price is more than ``threshold`` MADs from the median."""
    priced = products.where(F.col("UnitPrice").isNotNull())
    m = priced.agg(F.median("UnitPrice")).first()[0]
    if m is None:
        return priced.select("StockCode", "Description", "UnitPrice",
                             F.lit(None).cast("double").alias("robust_z")).limit(0)
    d = priced.agg(F.median(F.abs(F.col("UnitPrice") - F.lit(m)))).first()[0]
    if not d:
        return priced.select("StockCode", "Description", "UnitPrice",
                             F.lit(None).cast("double").alias("robust_z")).limit(0)
    z = (F.col("UnitPrice") - F.lit(m)) / F.lit(d)
    return priced.select("StockCode", "Description", "UnitPrice", z.cast("double").alias("robust_z")).where(
        F.abs(F.col("robust_z")) > threshold
    )


def stratified_sample_by_country(enriched: DataFrame, fraction: float = 0.1, seed: int = 42,
                                 per_country: dict[str, float] | None = None) -> DataFrame:
    """Bernoulli sample drawn independently within each country.

    Every row is kept with its country's probability (``fraction`` unless
    ``per_country`` names another), so each stratum's sample size follows
    its own binomial law.  A row is drawn by the hash of its values, its
    number among identical rows and the seed, so that the same rows give the
    same sample however they are stored or split.
    """
    p = F.lit(fraction)
    if per_country:
        mapping = F.create_map(*[x for kv in per_country.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        p = F.coalesce(mapping[F.col("Country")], p)
    exact = [name for name, kind in enriched.dtypes if kind not in ("float", "double")]  # 0.0 and -0.0 are one group, but not dealt alike
    copies = dealt_by(enriched, exact).groupBy(*enriched.columns).agg(F.count("*").alias("_copies"))
    draw = lambda i: F.pmod(F.xxhash64(*enriched.columns, i, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = F.filter(F.sequence(F.lit(1), F.col("_copies").cast("int")), lambda i: draw(i) < p)
    return copies.withColumn("_copy", F.explode(kept)).select(*enriched.columns)


def invoice_value_quantiles_by_country(lines: DataFrame, products: DataFrame,
                                       customers: DataFrame) -> DataFrame:
    """Spread of sale-invoice value per country: count, median, 90th and 99th percentile.

    An invoice's value is the net revenue of its lines (unpriced lines add
    nothing); an invoice whose lines fall under two countries is counted in
    each, as in the average transaction value.
    """
    from tillroll.functions.typing import is_sale
    from tillroll.plans.sales import revenue_once

    sales = attach_country(revenue_once(lines.where(is_sale()), products), customers)
    invoices = sales.groupBy("Country", "InvoiceNo").agg(
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("value"))
    out = quantiles(invoices, ["Country"], "value", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.withColumnRenamed("n", "invoices")


# -- runners -----------------------------------------------------------------

def run_approx_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customers_by_country(Inputs.at(spark, folder).customers)


def run_approx_invoices_by_country(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return approx_invoices_by_country(i.lines, i.customers)


def run_approx_price_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return approx_price_quantiles_by_month(i.lines, i.products)


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(Inputs.at(spark, folder).raw.order_lines)


def run_invoice_value_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return invoice_value_quantiles_by_country(i.lines, i.products, i.customers)


def run_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return price_outliers(Inputs.at(spark, folder).products)


def run_stratified_sample_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_sample_by_country(Inputs.at(spark, folder).enriched())


# -- reference SQL (DuckDB) over the raw tables ------------------------------

PRICE_OUTLIERS_SQL = with_star("""
WITH p AS (SELECT * FROM products WHERE UnitPrice IS NOT NULL),
m AS (SELECT median(UnitPrice) AS M FROM p),
d AS (SELECT median(abs(UnitPrice - m.M)) AS D FROM p, m)
SELECT StockCode, Description, UnitPrice, (UnitPrice - m.M) / d.D AS robust_z
FROM p, m, d WHERE d.D <> 0 AND abs((UnitPrice - m.M) / d.D) > 10""")

APPROX_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, StockCode) AS INTEGER) AS rank,
       StockCode, CAST(count(*) AS DOUBLE) AS est_lines
FROM invoice_lines GROUP BY StockCode ORDER BY rank LIMIT 20"""
