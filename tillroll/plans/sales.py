"""Sales reports over the order-line star.

Revenue is always net: credit notes carry negative quantities and offset
sales.  A line whose product has no catalog price has NULL revenue and
adds nothing to a sum; a group where every revenue is NULL reports 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.typing import calendar_month, calendar_year, is_credit, is_sale
from tillroll.operators.ranking import top_k, top_n_per_group
from tillroll.operators.star import (
    attach_country,
    enrich_order_lines,
    line_revenue,
    price_lines,
)
from tillroll.plans.inputs import Inputs, with_star


def _net(col: str = "Revenue") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0.0)).cast("double")


def code_price_totals(products: DataFrame) -> DataFrame:
    """One row per StockCode: the sum of its non-NULL catalog prices.

    A line priced through this table gets the same revenue as the sum over
    its rows in the full star join, without multiplying the line, so line
    counts and quantities stay per line.
    """
    return products.groupBy("StockCode").agg(F.sum("UnitPrice").alias("PriceTotal"))


def revenue_once(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with ``Revenue`` summed over all their catalog rows, one row per line."""
    priced = lines.join(code_price_totals(products), "StockCode", "left")
    return priced.withColumn("Revenue", line_revenue("Quantity", "PriceTotal")).drop("PriceTotal")


def revenue_parts(lines: DataFrame, products: DataFrame, customers: DataFrame,
                  keys: list[str] | None = None) -> DataFrame:
    """Partial net revenue and star-join row counts per (Country, *keys).

    ``keys`` name line columns (``Year`` and ``Month`` are derived from the
    invoice time on request).  Summing ``r`` (NULLs skipped) and ``n`` per
    group gives exactly the revenue and row count of the full star join.
    """
    keys = list(keys or [])
    derived = {"Year": calendar_year(), "Month": calendar_month()}
    lines = lines.withColumns({k: derived[k] for k in keys if k in derived})
    star = enrich_order_lines(lines, products, customers)
    return star.groupBy("Country", *keys).agg(F.sum("Revenue").alias("r"), F.count("*").alias("n"))


def top_countries_by_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most distinct customers; ties by Country."""
    counts = customers.groupBy("Country").agg(
        F.count_distinct("CustomerID").alias("num_customers")
    )
    return top_k(counts, [F.col("num_customers").desc(), F.col("Country").asc_nulls_last()], k)


def revenue_by_country(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue per customer country, NULL country for unmatched lines."""
    return revenue_parts(lines, products, customers).groupBy("Country").agg(_net("r").alias("TotalRevenue"))


def price_vs_volume(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean catalog price and net quantity per code, over lines with a catalog row."""
    joined = price_lines(lines, products, how="inner")
    return joined.groupBy("StockCode").agg(
        F.avg("UnitPrice").cast("double").alias("AverageUnitPrice"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantitySold"),
    )


def top_priced_per_month(lines: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-priced order lines of each calendar month.

    Unpriced lines rank last; lines with no date form a (NULL, NULL) month.
    Ties go to the smaller StockCode.
    """
    priced = price_lines(lines, products).select(
        calendar_year().alias("Year"), calendar_month().alias("Month"), "StockCode", "UnitPrice"
    )
    order = [F.col("UnitPrice").desc_nulls_last(), F.col("StockCode").asc_nulls_last()]
    top = top_n_per_group(priced, ["Year", "Month"], order, n)
    return top.select("Year", "Month", "StockCode", "UnitPrice", F.col("rank").cast("int"))


def avg_transaction_value(enriched: DataFrame) -> DataFrame:
    """Net revenue per country divided by its number of distinct invoices."""
    per_invoice = enriched.groupBy("Country", "InvoiceNo").agg(F.sum("Revenue").alias("r"))
    return per_invoice.groupBy("Country").agg(
        (_net("r") / F.count("*")).cast("double").alias("AvgTransactionValue")
    )


def revenue_by_country_month(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue and line rows per (Country, Year, Month)."""
    parts = revenue_parts(lines, products, customers, ["Year", "Month"])
    return parts.groupBy("Country", "Year", "Month").agg(
        _net("r").alias("TotalRevenue"), F.sum("n").cast("bigint").alias("line_rows"))


def _month_index(year: str = "Year", month: str = "Month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def month_over_month_revenue(monthly: DataFrame) -> DataFrame:
    """Each country-month against the calendar month before it."""
    dated = monthly.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    w = Window.partitionBy("Country").orderBy("Year", "Month")
    prev_idx = F.lag(_month_index()).over(w)
    prev_rev = F.lag("TotalRevenue").over(w)
    out = dated.withColumn(
        "prev_revenue",
        F.when(prev_idx == _month_index() - 1, prev_rev).cast("double"),
    ).withColumn("change", F.col("TotalRevenue") - F.col("prev_revenue"))
    out = out.withColumn(
        "pct_change",
        F.when(F.col("prev_revenue") != 0, F.col("change") / F.col("prev_revenue")).cast("double"),
    )
    return out.select("Country", "Year", "Month", "TotalRevenue", "prev_revenue", "change", "pct_change")


def cumulative_revenue_by_country(monthly: DataFrame) -> DataFrame:
    """Running net revenue per country in calendar order."""
    dated = monthly.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    w = (Window.partitionBy("Country").orderBy("Year", "Month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dated.select(
        "Country", "Year", "Month", "TotalRevenue",
        F.sum("TotalRevenue").over(w).cast("double").alias("cumulative_revenue"),
    )


def revenue_rollup_country_month(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue at month, year, country and grand-total level in one table.

    Lines are first summed per (Country, Year, Month); the roll-up then runs
    over that small table.  ``level`` tells rolled-up NULLs from NULL data.
    """
    monthly = revenue_parts(lines, products, customers, ["Year", "Month"]).groupBy(
        "Country", "Year", "Month").agg(F.sum("r").alias("r"))
    rolled = monthly.rollup("Country", "Year", "Month").agg(
        _net("r").alias("TotalRevenue"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "month")
        .when(F.col("gid") == 1, "year")
        .when(F.col("gid") == 3, "country")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "Country", "Year", "Month", "TotalRevenue")


MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def monthly_revenue_pivot(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net revenue per (Country, Year) with one column per calendar month."""
    dated = lines.where(F.col("InvoiceDate").isNotNull())
    monthly = revenue_parts(dated, products, customers, ["Year", "Month"]).groupBy(
        "Country", "Year", "Month").agg(_net("r").alias("r"))
    wide = monthly.groupBy("Country", "Year").pivot("Month", list(range(1, 13))).agg(F.first("r"))
    return wide.select(
        "Country", "Year",
        *[F.col(str(m)).cast("double").alias(name) for m, name in zip(range(1, 13), MONTH_COLUMNS)],
    )


def revenue_share_by_country(by_country: DataFrame) -> DataFrame:
    """Each country's revenue, share of the total and rank (one row per country)."""
    everything = Window.partitionBy()
    total = F.sum("TotalRevenue").over(everything)
    order = Window.orderBy(F.col("TotalRevenue").desc(), F.col("Country").asc_nulls_last())
    return by_country.select(
        "Country", "TotalRevenue",
        F.when(total != 0, F.col("TotalRevenue") / total).cast("double").alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def top_customers_by_revenue(lines: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest net revenue, ranked from 1."""
    known = lines.where(F.col("CustomerID").isNotNull())
    totals = revenue_once(known, products).groupBy("CustomerID").agg(_net().alias("TotalRevenue"))
    order = [F.col("TotalRevenue").desc(), F.col("CustomerID").asc()]
    best = top_k(totals, order, k)
    return best.select(
        "CustomerID", "TotalRevenue",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def invoice_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, net value, first time, credit flag."""
    return revenue_once(lines, products).groupBy("InvoiceNo").agg(
        F.count("*").alias("line_rows"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        _net().alias("invoice_revenue"),
        F.min("InvoiceDate").alias("first_time"),
    ).withColumn("is_credit", is_credit())


def basket_size_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Average lines and units per sale invoice, per customer country."""
    sales = attach_country(lines.where(is_sale()), customers)
    per_invoice = sales.groupBy("Country", "InvoiceNo").agg(
        F.count("*").alias("n"), F.sum("Quantity").alias("u")
    )
    return per_invoice.groupBy("Country").agg(
        F.count("*").alias("invoices"),
        (F.sum("n") / F.count("*")).cast("double").alias("avg_lines"),
        (F.coalesce(F.sum("u"), F.lit(0)) / F.count("*")).cast("double").alias("avg_units"),
    )


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Lines, invoices and net units per hour of day."""
    return (
        lines.where(F.col("InvoiceDate").isNotNull())
        .groupBy(F.hour("InvoiceDate").cast("int").alias("hour"))
        .agg(
            F.count("*").alias("line_rows"),
            F.count_distinct("InvoiceNo").alias("invoices"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


def weekday_sales_profile(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices and net revenue per weekday, 1 = Monday to 7 = Sunday."""
    dated = revenue_once(lines.where(F.col("InvoiceDate").isNotNull()), products)
    weekday = ((F.dayofweek("InvoiceDate") + 5) % 7 + 1).cast("int")
    return dated.groupBy(weekday.alias("weekday")).agg(
        F.count_distinct("InvoiceNo").alias("invoices"), _net().alias("revenue")
    )


def daily_sales_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar day: sale and credit invoices, lines, units, net revenue."""
    dated = revenue_once(lines.where(F.col("InvoiceDate").isNotNull()), products)
    return dated.groupBy(F.to_date("InvoiceDate").alias("sale_date")).agg(
        F.count_distinct(F.when(is_sale(), F.col("InvoiceNo"))).alias("sale_invoices"),
        F.count_distinct(F.when(is_credit(), F.col("InvoiceNo"))).alias("credit_invoices"),
        F.count("*").alias("line_rows"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("units"),
        _net().alias("revenue"),
    )


def top_products_by_quantity_per_country(lines: DataFrame, customers: DataFrame,
                                         n: int = 5) -> DataFrame:
    """The ``n`` codes with the highest net quantity in each country."""
    net = (
        attach_country(lines, customers)
        .groupBy("Country", "StockCode")
        .agg(F.sum("Quantity").cast("bigint").alias("net_quantity"))
        .where(F.col("net_quantity").isNotNull())
    )
    order = [F.col("net_quantity").desc(), F.col("StockCode").asc()]
    top = top_n_per_group(net, ["Country"], order, n)
    return top.select("Country", F.col("rank").cast("int"), "StockCode", "net_quantity")


def return_rate_by_product(lines: DataFrame) -> DataFrame:
    """Units sold, units credited back and their ratio per code."""
    sold = F.when(is_sale() & (F.col("Quantity") > 0), F.col("Quantity"))
    back = F.when(is_credit() & (F.col("Quantity") < 0), -F.col("Quantity"))
    per_code = (
        lines.where(sold.isNotNull() | back.isNotNull())
        .groupBy("StockCode")
        .agg(
            F.coalesce(F.sum(sold), F.lit(0)).cast("bigint").alias("sold_units"),
            F.coalesce(F.sum(back), F.lit(0)).cast("bigint").alias("returned_units"),
        )
    )
    return per_code.withColumn(
        "return_rate",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")).cast("double"),
    )


def credit_notes_by_country(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country: credit invoices, credited units and value, and the
    credited share of gross sales value, for monitoring returns."""
    priced = attach_country(revenue_once(lines, products), customers)
    credit = is_credit()
    per_country = priced.groupBy("Country").agg(
        F.count_distinct(F.when(credit, F.col("InvoiceNo"))).alias("credit_invoices"),
        F.coalesce(F.sum(F.when(credit, -F.col("Quantity"))), F.lit(0)).cast("bigint").alias("credited_units"),
        F.coalesce(F.sum(F.when(credit, -F.col("Revenue"))), F.lit(0.0)).cast("double").alias("credited_value"),
        F.coalesce(F.sum(F.when(~credit, F.col("Revenue"))), F.lit(0.0)).cast("double").alias("gross_sales"),
    )
    return per_country.withColumn(
        "credit_share",
        F.when(F.col("gross_sales") != 0, F.col("credited_value") / F.col("gross_sales")).cast("double"),
    )


# -- runners: (spark, folder) -> DataFrame ----------------------------------

def run_top_countries_by_customers(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries_by_customers(Inputs.at(spark, folder).customers)


def run_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return revenue_by_country(i.lines, i.products, i.customers)


def run_price_vs_volume(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return price_vs_volume(i.lines, i.products)


def run_top_priced_per_month(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return top_priced_per_month(i.lines, i.products)


def run_avg_transaction_value(spark: SparkSession, folder: str) -> DataFrame:
    return avg_transaction_value(Inputs.at(spark, folder).enriched())


def run_revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return revenue_by_country_month(i.lines, i.products, i.customers)


def run_month_over_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return month_over_month_revenue(run_revenue_by_country_month(spark, folder))


def run_cumulative_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_revenue_by_country(run_revenue_by_country_month(spark, folder))


def run_revenue_rollup_country_month(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return revenue_rollup_country_month(i.lines, i.products, i.customers)


def run_monthly_revenue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return monthly_revenue_pivot(i.lines, i.products, i.customers)


def run_revenue_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_share_by_country(run_revenue_by_country(spark, folder))


def run_top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return top_customers_by_revenue(i.lines, i.products)


def run_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return invoice_totals(i.lines, i.products)


def run_basket_size_by_country(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return basket_size_by_country(i.lines, i.customers)


def run_hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_sales_profile(Inputs.at(spark, folder).lines)


def run_weekday_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return weekday_sales_profile(i.lines, i.products)


def run_daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return daily_sales_summary(i.lines, i.products)


def run_top_products_by_quantity_per_country(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return top_products_by_quantity_per_country(i.lines, i.customers)


def run_credit_notes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.at(spark, folder)
    return credit_notes_by_country(i.lines, i.products, i.customers)


def run_return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return return_rate_by_product(Inputs.at(spark, folder).lines)


# -- reference SQL (DuckDB) over the raw tables ------------------------------

TOP_COUNTRIES_BY_CUSTOMERS_SQL = with_star("""
SELECT Country, count(DISTINCT CustomerID) AS num_customers FROM customers
GROUP BY Country ORDER BY num_customers DESC, Country ASC LIMIT 10""")

REVENUE_BY_COUNTRY_SQL = with_star("""
SELECT Country, coalesce(sum(Revenue), 0.0) AS TotalRevenue FROM enriched GROUP BY Country""")

PRICE_VS_VOLUME_SQL = with_star("""
SELECT l.StockCode, avg(p.UnitPrice) AS AverageUnitPrice, CAST(sum(l.Quantity) AS BIGINT) AS TotalQuantitySold
FROM lines l JOIN products p ON l.StockCode = p.StockCode GROUP BY l.StockCode""")

TOP_PRICED_PER_MONTH_SQL = with_star("""
SELECT Year, Month, StockCode, UnitPrice, rank FROM (
  SELECT CAST(year(l.InvoiceDate) AS INTEGER) AS Year, CAST(month(l.InvoiceDate) AS INTEGER) AS Month,
         l.StockCode, p.UnitPrice,
         CAST(row_number() OVER (PARTITION BY year(l.InvoiceDate), month(l.InvoiceDate)
              ORDER BY p.UnitPrice DESC NULLS LAST, l.StockCode ASC) AS INTEGER) AS rank
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode)
WHERE rank <= 3""")

AVG_TRANSACTION_VALUE_SQL = with_star("""
SELECT Country, coalesce(sum(Revenue), 0.0) / count(DISTINCT InvoiceNo) AS AvgTransactionValue
FROM enriched GROUP BY Country""")

REVENUE_BY_COUNTRY_MONTH_SQL = with_star("""
SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       coalesce(sum(Revenue), 0.0) AS TotalRevenue, count(*) AS line_rows
FROM enriched GROUP BY ALL""")

_MONTHLY_SQL = """monthly AS (
  SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
         coalesce(sum(Revenue), 0.0) AS TotalRevenue
  FROM enriched WHERE InvoiceDate IS NOT NULL GROUP BY ALL)"""

MONTH_OVER_MONTH_REVENUE_SQL = with_star(f"""
WITH {_MONTHLY_SQL}
SELECT m.Country, m.Year, m.Month, m.TotalRevenue, p.TotalRevenue AS prev_revenue,
       m.TotalRevenue - p.TotalRevenue AS change,
       CASE WHEN p.TotalRevenue <> 0 THEN (m.TotalRevenue - p.TotalRevenue) / p.TotalRevenue END AS pct_change
FROM monthly m LEFT JOIN monthly p
  ON m.Country IS NOT DISTINCT FROM p.Country AND m.Year * 12 + m.Month - 1 = p.Year * 12 + p.Month""")

CUMULATIVE_REVENUE_BY_COUNTRY_SQL = with_star(f"""
WITH {_MONTHLY_SQL}
SELECT Country, Year, Month, TotalRevenue,
       sum(TotalRevenue) OVER (PARTITION BY Country ORDER BY Year, Month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM monthly""")

REVENUE_ROLLUP_COUNTRY_MONTH_SQL = with_star("""
SELECT CASE grouping(Country, Year, Month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       Country, Year, Month, coalesce(sum(Revenue), 0.0) AS TotalRevenue
FROM (SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS Year,
             CAST(month(InvoiceDate) AS INTEGER) AS Month, Revenue FROM enriched)
GROUP BY ROLLUP (Country, Year, Month)""")

MONTHLY_REVENUE_PIVOT_SQL = with_star(f"""
WITH {_MONTHLY_SQL}
SELECT Country, Year,
""" + ",\n".join(
    f"  max(CASE WHEN Month = {m} THEN TotalRevenue END) AS m{m:02d}" for m in range(1, 13)
) + """
FROM monthly GROUP BY Country, Year""")

REVENUE_SHARE_BY_COUNTRY_SQL = with_star("""
WITH r AS (SELECT Country, coalesce(sum(Revenue), 0.0) AS TotalRevenue FROM enriched GROUP BY Country)
SELECT Country, TotalRevenue,
       CASE WHEN sum(TotalRevenue) OVER () <> 0 THEN TotalRevenue / sum(TotalRevenue) OVER () END AS share,
       CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Country ASC NULLS LAST) AS INTEGER) AS rank
FROM r""")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_star("""
WITH t AS (
  SELECT l.CustomerID, coalesce(sum(l.Quantity * p.UnitPrice), 0.0) AS TotalRevenue
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode
  WHERE l.CustomerID IS NOT NULL GROUP BY l.CustomerID)
SELECT CustomerID, TotalRevenue,
       CAST(row_number() OVER (ORDER BY TotalRevenue DESC, CustomerID ASC) AS INTEGER) AS rank
FROM t ORDER BY rank LIMIT 20""")

INVOICE_TOTALS_SQL = with_star("""
WITH per_line AS (
  SELECT InvoiceNo, count(*) AS line_rows, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
         min(InvoiceDate) AS first_time
  FROM lines GROUP BY InvoiceNo),
rev AS (
  SELECT l.InvoiceNo, coalesce(sum(l.Quantity * p.UnitPrice), 0.0) AS invoice_revenue
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode GROUP BY l.InvoiceNo)
SELECT a.InvoiceNo, a.line_rows, a.total_quantity, r.invoice_revenue, a.first_time,
       starts_with(a.InvoiceNo, 'C') AS is_credit
FROM per_line a JOIN rev r ON a.InvoiceNo = r.InvoiceNo""")

BASKET_SIZE_BY_COUNTRY_SQL = with_star("""
WITH s AS (
  SELECT c.Country, l.InvoiceNo, l.Quantity FROM lines l
  LEFT JOIN customers c ON l.CustomerID = c.CustomerID
  WHERE NOT starts_with(l.InvoiceNo, 'C'))
SELECT Country, count(DISTINCT InvoiceNo) AS invoices,
       count(*) / count(DISTINCT InvoiceNo) AS avg_lines,
       coalesce(sum(Quantity), 0) / count(DISTINCT InvoiceNo) AS avg_units
FROM s GROUP BY Country""")

HOURLY_SALES_PROFILE_SQL = with_star("""
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS hour, count(*) AS line_rows,
       count(DISTINCT InvoiceNo) AS invoices, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units
FROM lines WHERE InvoiceDate IS NOT NULL GROUP BY 1""")

WEEKDAY_SALES_PROFILE_SQL = with_star("""
SELECT CAST(isodow(l.InvoiceDate) AS INTEGER) AS weekday, count(DISTINCT l.InvoiceNo) AS invoices,
       coalesce(sum(l.Quantity * p.UnitPrice), 0.0) AS revenue
FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode
WHERE l.InvoiceDate IS NOT NULL GROUP BY 1""")

DAILY_SALES_SUMMARY_SQL = with_star("""
WITH per_line AS (
  SELECT CAST(InvoiceDate AS DATE) AS sale_date,
         count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS sale_invoices,
         count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS credit_invoices,
         count(*) AS line_rows, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units
  FROM lines WHERE InvoiceDate IS NOT NULL GROUP BY 1),
rev AS (
  SELECT CAST(l.InvoiceDate AS DATE) AS sale_date, coalesce(sum(l.Quantity * p.UnitPrice), 0.0) AS revenue
  FROM lines l LEFT JOIN products p ON l.StockCode = p.StockCode
  WHERE l.InvoiceDate IS NOT NULL GROUP BY 1)
SELECT a.*, r.revenue FROM per_line a JOIN rev r ON a.sale_date = r.sale_date""")

TOP_PRODUCTS_BY_QUANTITY_PER_COUNTRY_SQL = with_star("""
WITH net AS (
  SELECT c.Country, l.StockCode, CAST(sum(l.Quantity) AS BIGINT) AS net_quantity
  FROM lines l LEFT JOIN customers c ON l.CustomerID = c.CustomerID
  GROUP BY c.Country, l.StockCode HAVING sum(l.Quantity) IS NOT NULL),
r AS (
  SELECT Country, CAST(row_number() OVER (PARTITION BY Country ORDER BY net_quantity DESC, StockCode ASC) AS INTEGER) AS rank,
         StockCode, net_quantity FROM net)
SELECT * FROM r WHERE rank <= 5""")

RETURN_RATE_BY_PRODUCT_SQL = with_star("""
WITH t AS (
  SELECT StockCode,
         CAST(coalesce(sum(CASE WHEN NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 THEN Quantity END), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(sum(CASE WHEN starts_with(InvoiceNo, 'C') AND Quantity < 0 THEN -Quantity END), 0) AS BIGINT) AS returned_units
  FROM lines
  WHERE (NOT starts_with(InvoiceNo, 'C') AND Quantity > 0) OR (starts_with(InvoiceNo, 'C') AND Quantity < 0)
  GROUP BY StockCode)
SELECT StockCode, sold_units, returned_units,
       CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM t""")

CREDIT_NOTES_BY_COUNTRY_SQL = with_star("""
WITH rev AS (
  SELECT l.rid, any_value(l.InvoiceNo) AS InvoiceNo, any_value(l.Quantity) AS Quantity,
         any_value(l.CustomerID) AS CustomerID, sum(l.Quantity * p.UnitPrice) AS Revenue
  FROM (SELECT *, row_number() OVER () AS rid FROM lines) l
  LEFT JOIN products p ON l.StockCode = p.StockCode GROUP BY l.rid),
t AS (SELECT c.Country, r.* FROM rev r LEFT JOIN customers c ON r.CustomerID = c.CustomerID)
SELECT Country,
       count(DISTINCT InvoiceNo) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS credit_invoices,
       CAST(coalesce(sum(-Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C')), 0) AS BIGINT) AS credited_units,
       coalesce(sum(-Revenue) FILTER (WHERE starts_with(InvoiceNo, 'C')), 0.0) AS credited_value,
       coalesce(sum(Revenue) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')), 0.0) AS gross_sales,
       CASE WHEN coalesce(sum(Revenue) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')), 0.0) <> 0
            THEN coalesce(sum(-Revenue) FILTER (WHERE starts_with(InvoiceNo, 'C')), 0.0)
                 / sum(Revenue) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')) END AS credit_share
FROM t GROUP BY Country""")
