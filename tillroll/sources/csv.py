"""Delimited-text sources: raw catalog and customer files named by their
header, and order-line drops read against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Order-line files: five nullable strings bound by position, whatever the header says.
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType(), True),
    T.StructField("StockCode", T.StringType(), True),
    T.StructField("Quantity", T.StringType(), True),
    T.StructField("InvoiceDate", T.StringType(), True),
    T.StructField("CustomerID", T.StringType(), True),
])

#: Raw text as delivered: a header, no type inference, outer spaces kept, quotes doubled inside quotes.
RAW_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
#: For reading: quoted values may hold line breaks, and only a value that is left out is NULL, not a quoted empty one.
#: A file is then read by one task, so large deliveries should come in several files.
RAW_READ_OPTIONS = RAW_TEXT_OPTIONS | {"multiLine": "true", "nullValue": "\0"}
#: Column with the text of a record that has too few or too many fields; NULL for all others.
MALFORMED = "_malformed"


def read_headed_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Every column a string, named by the file's header."""
    return spark.read.options(**{**RAW_READ_OPTIONS, **options}).csv(path)


def read_order_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Order-line drops against :data:`ORDER_LINE_SCHEMA`, bound by position."""
    return spark.read.schema(ORDER_LINE_SCHEMA).options(**{**RAW_READ_OPTIONS, **options}).csv(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """All records of a file or folder, with :data:`MALFORMED` as the last column.

    With a ``schema`` fields are bound by position, whatever the header says;
    without one, columns are strings named by the header, which all files
    must share.
    """
    by_name = schema is None
    if by_name:
        schema = read_headed_csv(spark, path, **options).schema
    fields = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType(), True)])
    checks = {"columnNameOfCorruptRecord": MALFORMED, "enforceSchema": str(not by_name).lower()}
    return spark.read.schema(fields).options(**{**RAW_READ_OPTIONS, **checks, **options}).csv(path)


def bind_order_columns(df: DataFrame) -> DataFrame:
    """The first five columns of any order-line table as the declared strings."""
    names = [f.name for f in ORDER_LINE_SCHEMA.fields]
    return df.select(*[df[df.columns[i]].cast("string").alias(n) for i, n in enumerate(names)])
