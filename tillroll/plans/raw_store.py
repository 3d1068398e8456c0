"""Load delivered text files into a raw store that both batch loads start from.

Catalog and customer files are bound by the names in their header, order files
by position.  Every value is kept as delivered; typing and validation come
later.  Records with a wrong number of fields are set aside for each source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import store
from tillroll.sources.csv import MALFORMED, ORDER_LINE_SCHEMA, read_records

#: Columns of each source, in the order in which records list their values.
SOURCES = {
    "products": ("StockCode", "Description", "UnitPrice"),
    "customers": ("CustomerID", "Country"),
    "orders": tuple(ORDER_LINE_SCHEMA.names),
}


def load_delimited_sources(spark: SparkSession, files: dict[str, str], root: str) -> dict[str, int]:
    """Replace the raw tables under ``root`` by the records of ``files``.

    ``files`` gives the file or folder of each source in :data:`SOURCES`.
    Each source becomes the table ``<root>/<source>``; records with too few
    or too many fields go to ``<root>/<source>_set_aside`` as text.  Returns
    how many records of each source were set aside.
    """
    aside = {}
    for source, path in files.items():
        records = read_records(spark, path, ORDER_LINE_SCHEMA if source == "orders" else None)
        store.write_parquet(records.where(F.col(MALFORMED).isNull()).select(*SOURCES[source]), f"{root}/{source}")
        malformed = records.where(F.col(MALFORMED).isNotNull()).withColumnRenamed(MALFORMED, "record")
        store.write_parquet(malformed, f"{root}/{source}_set_aside")
        aside[source] = store.read_parquet(spark, f"{root}/{source}_set_aside").count()
    return aside


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    """What the raw store holds: ``source`` and ``fields``, the record's values in order."""
    tables = [
        store.read_parquet(spark, f"{root}/{source}").select(F.lit(source).alias("source"), F.array(*columns).alias("fields"))
        for source, columns in SOURCES.items()
    ]
    return reduce(DataFrame.unionByName, tables)


# -- reference SQL (DuckDB) over the raw tables ------------------------------

LOAD_DELIMITED_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, [{', '.join(columns)}] AS fields FROM {table}"
    for (source, columns), table in zip(SOURCES.items(), ("product_catalog", "customer_master", "invoice_lines")))
