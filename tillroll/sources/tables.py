"""The four raw retail tables, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder.  Text columns stay
text; typing is the job of :mod:`tillroll.operators.conform`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.settings import use_utc

ORDER_LINES = "invoice_lines"
CATALOG = "product_catalog"
CUSTOMERS = "customer_master"
CUSTOMER_UPDATES = "customer_updates"

RAW_TABLES = (ORDER_LINES, CATALOG, CUSTOMERS, CUSTOMER_UPDATES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw tables of one folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "RawTables":
        use_utc(spark)
        return cls(spark, folder)

    @property
    def order_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, ORDER_LINES)

    @property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.folder, CATALOG)

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, CUSTOMERS)

    @property
    def customer_updates(self) -> DataFrame:
        return read_table(self.spark, self.folder, CUSTOMER_UPDATES)
