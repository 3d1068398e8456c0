"""Monthly loads: each batch once, only the months it touches, and a bounded number of report versions."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, data_dir
from tillroll.plans import monthly_loads
from tillroll.plans.inputs import Inputs
from tillroll.plans.sales import revenue_by_country
from tillroll.settings import fresh_folder
from tillroll.sources import store


def test_a_load_applies_once_and_resumes(spark, monkeypatch):
    inputs = Inputs.at(spark, data_dir("odd"))
    facts = monthly_loads.FactStore(spark, fresh_folder(spark, "test_facts"))
    with pytest.raises(FileNotFoundError):
        facts.facts()
    args = (facts, inputs.raw.order_lines, inputs.products, inputs.customers)
    # The second load's entry is lost: its files are written, but it never counts as applied.
    write, calls = store.write_parquet, []

    def stop(*a, **b):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("stopped for the test")
        return write(*a, **b)

    monkeypatch.setattr(store, "write_parquet", stop)
    with pytest.raises(OSError):
        monthly_loads.load_new_months(*args)
    monkeypatch.setattr(store, "write_parquet", write)
    first = facts.applied()
    assert len(first) == 1
    before = {p: p.stat().st_mtime_ns for p in Path(facts.root.removeprefix("file:")).rglob("part-*")}
    rest = monthly_loads.load_new_months(*args)
    assert rest and min(rest) > max(first)
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    report = facts.report().collect()
    assert monthly_loads.load_new_months(*args) == [] and not facts.apply(rest[0], inputs.enriched())
    assert_same_rows(facts.report().collect(), report)
    assert sum(r.rows_added for r in report) == inputs.enriched().count()
    stored = facts.facts()
    assert_same_rows(stored.drop("Year", "Month").collect(), inputs.enriched().collect())
    assert stored.where("(Year IS NULL) <> (InvoiceDate IS NULL) OR Year <> year(InvoiceDate) OR Month <> month(InvoiceDate)").count() == 0


def test_only_the_newest_versions_remain(spark):
    inputs = Inputs.at(spark, data_dir("sf0.001"))
    table = fresh_folder(spark, "test_versions")
    older = store.write_parquet(spark.range(1), table, label="2000-01-01")  # by another run
    reports = store.Publication(spark, table)
    monthly_loads.publish_revenue_by_month(inputs.raw.order_lines, inputs.products, inputs.customers, reports, keep=3)
    versions = reports.versions()
    assert len(versions) == 4 and older in versions.values()
    assert reports.prune(3) == [] and reports.versions() == versions
    expected = revenue_by_country(inputs.lines, inputs.products, inputs.customers)
    assert_same_rows(store.read_parquet(spark, table).collect(), expected.collect())
    with pytest.raises(ValueError):
        reports.prune(0)
    assert [p for p in reports.prune(1) if p == older] == [] and older in reports.versions().values()
