"""The reports on the public sample rows that they were specified with.

Input and expected rows are those of that sample, unchanged.

Seven order lines: a sale and the credit note that reverses it, lines of
products missing from the catalog, a second line of an invoice and a
one-digit hour; five catalog rows with a repeated code, an empty
description and a price without a decimal point; four customers.
"""

import datetime as dt

import pytest

from tillroll.operators.conform import prepare_order_lines, type_products
from tillroll.operators.star import enrich_order_lines
from tillroll.plans.sales import (
    avg_transaction_value,
    price_vs_volume,
    revenue_by_country,
    top_countries_by_customers,
    top_priced_per_month,
)
from tests.support import assert_same_rows

ORDERS = [
    ("541431", "23166", "74215", "1/18/2011 10:01", "12346"),
    ("C541433", "23166", "-74215", "1/18/2011 10:17", "12346"),
    ("549222", "20665", "6", "4/7/2011 10:43", "12347"),
    ("539318", "21211", "72", "12/16/2010 19:09", "12348"),
    ("539318", "21725", "48", "12/16/2010 19:09", "12348"),
    ("577609", "21086", "12", "11/21/2011 9:51", "12349"),
    ("577609", "21533", "3", "11/21/2011 9:51", "12349"),
]
PRODUCTS = [
    ("23166", "MEDIUM CERAMIC TOP STORAGE JAR", "2.69"),
    ("21171", "BATHROOM METAL SIGN ", "4.36"),
    ("21171", None, "2.1"),
    ("21725", "SWEETIES  STICKERS", "4"),
    ("21533", "RETROSPOT LARGE MILK JUG", "3.94"),
]
CUSTOMERS = [("12346", "United Kingdom"), ("12347", "Iceland"), ("12348", "Finland"), ("12349", "Italy")]


@pytest.fixture()
def sample(spark):
    orders = spark.createDataFrame(ORDERS, "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string")
    products = spark.createDataFrame(PRODUCTS, "StockCode string, Description string, UnitPrice string")
    customers = spark.createDataFrame(CUSTOMERS, "CustomerID string, Country string")
    # The report functions take any typed product table; these rows skip validation on purpose.
    return prepare_order_lines(orders), type_products(products), customers


def test_top_countries(sample):
    _, _, customers = sample
    got = top_countries_by_customers(customers).collect()
    assert [tuple(r) for r in got] == [("Finland", 1), ("Iceland", 1), ("Italy", 1), ("United Kingdom", 1)]


def test_revenue_by_country(sample):
    lines, products, customers = sample
    got = revenue_by_country(lines, products, customers).collect()
    assert_same_rows(got, [("Finland", 192.0), ("Italy", 11.82), ("Iceland", 0.0), ("United Kingdom", 0.0)])


def test_price_vs_volume(sample):
    lines, products, _ = sample
    got = price_vs_volume(lines, products).collect()
    assert_same_rows(got, [("21533", 3.94, 3), ("23166", 2.69, 0), ("21725", 4.0, 48)])


def test_top_priced_per_month(sample):
    lines, products, _ = sample
    got = top_priced_per_month(lines, products).collect()
    assert_same_rows(got, [
        (2010, 12, "21725", 4.0, 1), (2010, 12, "21211", None, 2),
        (2011, 1, "23166", 2.69, 1), (2011, 1, "23166", 2.69, 2),
        (2011, 4, "20665", None, 1), (2011, 11, "21533", 3.94, 1), (2011, 11, "21086", None, 2),
    ])


def test_avg_transaction_value_equals_revenue_here(sample):
    lines, products, customers = sample
    got = avg_transaction_value(enrich_order_lines(lines, products, customers)).collect()
    # Each country has one invoice except the United Kingdom, whose two net to zero.
    assert_same_rows(got, [("Finland", 192.0), ("Italy", 11.82), ("Iceland", 0.0), ("United Kingdom", 0.0)])


def test_prepared_schemas(sample):
    lines, products, _ = sample
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema.fields] == [
        ("InvoiceNo", "string"), ("StockCode", "string"), ("Quantity", "int"),
        ("InvoiceDate", "timestamp"), ("CustomerID", "string")]
    assert [(f.name, f.dataType.simpleString()) for f in products.schema.fields] == [
        ("StockCode", "string"), ("Description", "string"), ("UnitPrice", "double")]
    assert lines.where("InvoiceNo = '577609'").first()["InvoiceDate"] == dt.datetime(2011, 11, 21, 9, 51)


def test_repeated_product_key_multiplies_lines(spark):
    lines = prepare_order_lines(spark.createDataFrame(
        [("1", "A1", "2", "1/1/2023 1:00", "c")], "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string"))
    products = type_products(spark.createDataFrame(
        [("A1", "x", "1.5"), ("A1", "y", "2.5")], "StockCode string, Description string, UnitPrice string"))
    customers = spark.createDataFrame([("c", "Norland")], "CustomerID string, Country string")
    assert_same_rows(revenue_by_country(lines, products, customers).collect(), [("Norland", 8.0)])
    assert_same_rows(price_vs_volume(lines, products).collect(), [("A1", 2.0, 4)])
