"""Approximate reports stay inside their error bounds; samples are reproducible."""

import math

from pyspark.sql import functions as F

from tillroll.plans.estimates import (
    run_approx_customers_by_country,
    run_approx_invoices_by_country,
    run_approx_price_quantiles_by_month,
    run_stratified_sample_by_country,
)
from tillroll.plans.inputs import Inputs
from tillroll.operators.star import attach_country, price_lines
from tillroll.functions.typing import calendar_month, calendar_year
from tests.support import data_dir


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_estimates(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        i = Inputs.at(spark, folder)
        exact = {r.Country: r.n for r in i.customers.groupBy("Country").agg(F.count_distinct("CustomerID").alias("n")).collect()}
        got = {r.Country: r.approx_customers for r in run_approx_customers_by_country(spark, folder).collect()}
        assert got.keys() == exact.keys() and all(_within(got[k], exact[k]) for k in exact)
        lines = attach_country(i.lines, i.customers)
        exact = {r.Country: r.n for r in lines.groupBy("Country").agg(F.count_distinct("InvoiceNo").alias("n")).collect()}
        got = {r.Country: r.approx_invoices for r in run_approx_invoices_by_country(spark, folder).collect()}
        assert got.keys() == exact.keys() and all(_within(got[k], exact[k]) for k in exact)


def test_quantile_rank_error(spark):
    folder = data_dir("sf0.01")
    i = Inputs.at(spark, folder)
    priced = price_lines(i.lines.where(F.col("InvoiceDate").isNotNull()), i.products).where(
        F.col("UnitPrice").isNotNull()).select(calendar_year().alias("Y"), calendar_month().alias("M"), "UnitPrice")
    prices = {}
    for r in priced.collect():
        prices.setdefault((r.Y, r.M), []).append(r.UnitPrice)
    for r in run_approx_price_quantiles_by_month(spark, folder).collect():
        values = prices[(r.Year, r.Month)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_sample_sizes_and_reproducibility(spark):
    folder = data_dir("sf0.01")
    enriched = Inputs.at(spark, folder).enriched()
    sizes = {r.Country: r.n for r in enriched.groupBy("Country").agg(F.count("*").alias("n")).collect()}
    first = run_stratified_sample_by_country(spark, folder)
    got = {r.Country: r.n for r in first.groupBy("Country").agg(F.count("*").alias("n")).collect()}
    for country, n in sizes.items():
        k = got.get(country, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    again = run_stratified_sample_by_country(spark, folder)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_invoice_value_quantiles_rank_error(spark):
    from tillroll.plans.estimates import run_invoice_value_quantiles_by_country
    from tillroll.plans.sales import revenue_once
    from tillroll.functions.typing import is_sale

    folder = data_dir("odd")
    i = Inputs.at(spark, folder)
    sales = attach_country(revenue_once(i.lines.where(is_sale()), i.products), i.customers)
    values = {}
    for r in sales.groupBy("Country", "InvoiceNo").agg(F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("v")).collect():
        values.setdefault(r.Country, []).append(r.v)
    got = run_invoice_value_quantiles_by_country(spark, folder).collect()
    assert {r.Country for r in got} == set(values)
    for r in got:
        vals = values[r.Country]
        n = len(vals)
        assert r.invoices == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
