"""The order-drop file source and the run loop shared by the stream jobs.

A drop is a CSV file with a header and the columns of
:data:`DROP_FILE_SCHEMA` in that order: the five raw order-line texts, the
delivery time of each line and the name of the hourly file that carried it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tillroll.operators.conform import type_order_lines
from tillroll.settings import ship_code, use_utc
from tillroll.sources.csv import RAW_READ_OPTIONS, RAW_TEXT_OPTIONS

#: One drop file: the raw order-line text plus the delivery time of each line.
DROP_FILE_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType(), True),
    T.StructField("StockCode", T.StringType(), True),
    T.StructField("Quantity", T.StringType(), True),
    T.StructField("InvoiceDate", T.StringType(), True),
    T.StructField("CustomerID", T.StringType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
    T.StructField("source_file", T.StringType(), True),
])

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: A drop is read whole by one task, so compressing it costs no parallelism.
DROP_WRITE_OPTIONS = RAW_TEXT_OPTIONS | _TIMES | {"compression": "gzip"}

#: What a job remembers between triggers lies on the executors' disks; only a bounded part of it is in memory.
_STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def order_drops(spark: SparkSession, root: str, files_per_trigger: int = 100) -> DataFrame:
    """Raw order lines streamed from the drop folder, oldest files first."""
    use_utc(spark)
    ship_code(spark)
    return (
        spark.readStream.schema(DROP_FILE_SCHEMA)
        .options(**RAW_READ_OPTIONS, **_TIMES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .csv(root)
    )


def typed_drops(spark: SparkSession, root: str, files_per_trigger: int = 100) -> DataFrame:
    """Drops typed exactly as the batch jobs type order lines."""
    return type_order_lines(order_drops(spark, root, files_per_trigger))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start within keep their state as :data:`STATE_SETTINGS` say; other streams of the session don't."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_available(writer: DataStreamWriter, sink: str | None = None) -> None:
    """Process every file available now, then stop (one run of a job)."""
    with _state_on_disk(SparkSession.active()):
        query = writer.trigger(availableNow=True).start(sink) if sink else writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
