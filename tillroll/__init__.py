"""Retail order analytics on Spark.

Raw order lines, a product catalog and a customer master arrive as text.
This package validates and types them, keeps the product and customer
dimensions current, joins order lines to them and builds the reports a
retail data team runs: revenue by country, price against volume, the
highest-priced lines per month, customer behaviour, basket mining and
feed-quality audits.  Every step is a DataFrame transformation, so batch
and streaming share the same logic and Spark plans the physical work.
"""

__version__ = "0.1.0"
