"""Helpers for running streaming queries that resume from a checkpoint.

A job's ``target`` directory holds its table, with the checkpoint (offsets and state) under
``_progress``. With a trigger ``interval`` such as ``"1 minute"``, a query runs until it is stopped.
Without one, it processes all available data and terminates, which suits scheduled runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grantlake.session import clone_session
from grantlake.sinks.upserts import upsert
from grantlake.sources.tables import SCHEMAS

# RocksDB keeps state on executor disks; changelog checkpointing writes only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``source_dir`` as a stream with the named table's schema.

    The stream runs in a cloned session, with ``partitions`` shuffle partitions if given. It uses
    the RocksDB state store unless ``spark`` is configured with another provider.
    """
    session_conf = spark.conf.getAll
    overrides = {
        key: session_conf.get(key, default)
        for key, default in _STATE_STORE_CONFIG.items()
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    reader = clone_session(spark, overrides).readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def append_to(df: DataFrame, target: str, interval: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return _checkpointed_writer(df, target, interval).format("parquet").start(target)


def upsert_into(
    aggregated_df: DataFrame, target: str, keys: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that each micro-batch updates.

    The write is idempotent: a batch replayed after a failure upserts the same rows again.
    """
    return for_each_batch(
        aggregated_df, target, lambda df, _: upsert(df, target, keys), interval
    )


def for_each_batch(
    df: DataFrame,
    target: str,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch's new or updated rows and its batch ID."""
    return (
        _checkpointed_writer(df, target, interval)
        .outputMode("update")
        .foreachBatch(batch_fn)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _checkpointed_writer(
    df: DataFrame, target: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", f"{target}/_progress").trigger(
        **trigger
    )
