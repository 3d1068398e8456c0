"""Money checks against plain Python; test_against_sql compares them on whole tables."""

import datetime as dt
import random

from tillroll.operators.ranking import total_before
from tillroll.plans.controls import distinct_lines, excess_credits, product_abc_classes, revenue_overstatement

LINES = "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string"


def test_excess_equals_a_balance_kept_line_by_line(spark):
    r = random.Random(1)
    rows = []
    for i in range(600):
        credit = r.random() < 0.4
        rows.append((f"{'C' if credit else ''}{i}", r.choice("AB"), str(r.randrange(1, 9) * (-1 if credit else 1)), f"1/{r.randrange(1, 29)}/2023 9:00", r.choice("xyz")))
    expected = {}
    for no, code, units, day, customer in sorted(rows, key=lambda x: (int(x[3].split("/")[1]), x[0].startswith("C"))):
        state = expected.setdefault((customer, code), [0, 0, 0, 0])
        units = int(units)
        taken = min(-units, state[3]) if units < 0 else 0
        state[0] += max(units, 0)
        state[1] += max(-units, 0)
        state[2] += max(-units, 0) - taken
        state[3] += units if units > 0 else -taken
    odd = [("C9", "A", "-1", None, "x"), ("C9", "A", None, "1/1/2023 9:00", "x"), ("C9", "A", "-1", "1/1/2023 9:00", None), ("9", "A", "-1", "1/1/2023 9:00", "x")]
    df = spark.createDataFrame(rows + rows[:50] + odd, LINES)
    got = {(x.CustomerID, x.StockCode): [x.bought_units, x.credited_units, x.excess_units] for x in excess_credits(distinct_lines(df)).collect()}
    assert got == {k: v[:3] for k, v in expected.items()} and any(v[2] for v in expected.values())


def test_repeated_rows_leave_single_revenue_alone(spark):
    lines = [("1", "A", "2", None, "x"), ("2", "A", "1", None, "y"), ("3", "B", "1", None, "x"), ("4", "A", "1", None, None)]
    prices = [("A", 2.0), ("A", 4.0), ("A", None), ("B", None)]
    people = [("x", "Norway"), ("x", "Norway"), ("x", "Spain"), ("y", "Spain")]
    for repeats in (1, 3):
        got = revenue_overstatement(
            distinct_lines(spark.createDataFrame(lines * repeats, LINES)), spark.createDataFrame(prices, "StockCode string, UnitPrice double"),
            spark.createDataFrame(people, "CustomerID string, Country string")).collect()
        assert {x.Country: (x.TotalRevenue, round(x.single_revenue, 9)) for x in got} == {
            "Norway": (24.0 * repeats, 4.0), "Spain": (18.0 * repeats, 5.0), None: (6.0 * repeats, 3.0)}


def test_products_with_equal_revenue_share_a_class(spark):
    lines = spark.createDataFrame([("A", 70), ("B", 15), ("C", 15), ("D", -4), ("X", 9)], "StockCode string, Quantity int")
    products = spark.createDataFrame([(c, 1.0) for c in "ABCDE"], "StockCode string, UnitPrice double")
    got = {x.StockCode: (x.share_above, x.abc_class) for x in product_abc_classes(lines, products).collect()}
    assert got == {"A": (0.0, "A"), "B": (0.7, "A"), "C": (0.7, "A"), "D": (1.0, "C"), "E": (1.0, "C")}
    unsold = product_abc_classes(lines.where("false"), products).collect()
    assert {tuple(x) for x in unsold} == {(c, 0.0, None, "C") for c in "ABCDE"}


def test_totals_before_a_key_cross_tasks(spark):
    values = [random.Random(i).randrange(50) for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    sums = {v: sum(x for x in values if x < v) for v in set(values)}
    assert all(r.before == sums[r.v] for r in total_before(df, "v", "v", "before").collect())
