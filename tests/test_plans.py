"""The physical plans have the shape the reports are designed for."""

from tillroll.plans import sales
from tillroll.plans.inputs import Inputs
from tests.support import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_checked_dimensions_and_prunes(spark):
    plan = _plan(sales.run_revenue_by_country(spark, data_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<StockCode:string,Quantity:string,CustomerID:string>" in plan
    assert "PushedFilters: [IsNotNull(CustomerID), IsNotNull(Country)]" in plan
    assert "Python" not in plan


def test_star_join_reads_the_lines_once_without_broadcasts(spark):
    i = Inputs.at(spark, data_dir("odd"))
    direct = sorted(map(str, i.enriched().collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = Inputs.at(spark, data_dir("odd")).enriched()
        plan = _plan(shuffled)
        assert "BroadcastHashJoin" not in plan
        assert plan.count("invoice_lines.parquet") == 1
        assert sorted(map(str, shuffled.collect())) == direct
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_n_per_month_limits_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(sales.run_top_priced_per_month(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in plan


def test_top_k_is_a_bounded_sort(spark):
    plan = _plan(sales.run_top_countries_by_customers(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
