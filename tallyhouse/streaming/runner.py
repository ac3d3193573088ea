"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.folders import resolve_target
from tallyhouse.sources.tables import StoredTable

_STATE_STORE = "spark.sql.streaming.stateStore"

# Keep state on disk in RocksDB with changelog checkpointing, and skip metrics-only lookups.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, to be restarted by a scheduler.
    With an ``interval`` such as ``"5 minutes"`` it runs until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Pace
) -> None:
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    # Store the checkpoint inside the table directory so that both are deleted together.
    writer = writer.option("checkpointLocation", f"{path}/_checkpoint").trigger(
        **trigger_options
    )
    with _STREAM_START_LOCK, _state_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would send every duplicate of a row to one task. Partial aggregation combines
    them before the shuffle; a row is new when its only batch timestamp is the current one.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def merge_stream(
    stream: DataFrame,
    table: StoredTable,
    merge: Callable[[DataFrame, Mapping[str, int]], None],
    trigger: Pace,
    afterwards: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Merge each micro-batch into a table, and return the table once the query terminates.

    Running totals are stored in the table, so late data is never dropped and no watermark is
    needed. ``merge`` must commit the given progress together with its data, so that a batch
    replayed after a restart is detected and skipped. ``afterwards`` also runs for replayed batches
    and must be idempotent. Spark cannot prune columns through ``merge``, so pass only those needed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists or batch_id > table.progress["batch"]:
            merge(batch_df, {"batch": batch_id})
        else:
            # Consume the replayed batch anyway, or a stateful query would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        afterwards()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_query(stream.sparkSession, writer, table.path, trigger)
    if not table.exists:
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)
    return table.read()


def append_stream(
    stream: DataFrame, target: str | None, name: str, trigger: Pace
) -> DataFrame:
    """Append a stream to a table with Spark's file sink, and return the table on termination."""
    spark = stream.sparkSession
    path = f"{resolve_target(spark, target)}/{name}"
    _run_query(
        spark, stream.writeStream.format("parquet").option("path", path), path, trigger
    )
    return spark.read.schema(stream.schema).parquet(path)
