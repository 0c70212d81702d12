"""Backfills that replay stored tables through the streaming jobs in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from grantlake.session import (
    get_partition_count,
    new_scratch_path,
    get_shuffle_partitions,
)
from grantlake.sinks.upserts import read_upserted
from grantlake.sources.tables import read_table
from grantlake.streaming import awards, extraction
from grantlake.streaming.runner import await_all, stream_table

StreamingJob = Callable[[DataFrame, str], list[StreamingQuery]]


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: StreamingJob,
    num_batches: int = 3,
) -> str:
    """Stream all rows of an input table through ``job`` and return the job's target directory.

    Rows are cast to the table's schema and split into batches, and the job restarts from its
    checkpoint for each one. The number of state store partitions is capped at the larger of the
    table's partition count and the default parallelism, to avoid idle state stores.
    """
    target = new_scratch_path(spark, "stream")
    source_dir = new_scratch_path(spark, "inbox")
    df = read_table(spark, data_dir, table_name)
    max_partitions = max(get_partition_count(df), spark.sparkContext.defaultParallelism)
    partitions = min(get_shuffle_partitions(spark), max_partitions)
    batch_col = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_batches)
    )
    for batch_index in range(num_batches):
        df.filter(batch_col == batch_index).write.mode("append").parquet(source_dir)
        await_all(
            job(
                stream_table(spark, source_dir, table_name, partitions=partitions),
                target,
            )
        )
    return target


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream awards into the silver and quarantine tables and return the row counts of each."""
    target = backfill(spark, data_dir, "award_records", awards.ingest_silver)
    return awards.count_ingested_rows(spark, target)


def stream_holder_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holder dimension from a stream of awards."""
    target = backfill(spark, data_dir, "award_records", awards.maintain_holders)
    return read_upserted(spark, target)


def stream_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into a table of the current fact row for each changed award."""
    target = backfill(spark, data_dir, "award_changes", awards.maintain_changed_facts)
    return awards.changed_facts(spark, target)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream awards into monthly totals, deduplicating redelivered records."""
    target = backfill(spark, data_dir, "award_records", awards.maintain_monthly_totals)
    return awards.monthly_totals(spark, target)


def stream_page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream datastore pages into a table of page coverage per resource."""
    target = backfill(spark, data_dir, "datastore_pages", extraction.track_pages)
    return read_upserted(spark, target)


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statistics API responses into error rates over one-hour sliding windows."""
    target = backfill(spark, data_dir, "endpoint_responses", extraction.watch_errors)
    return read_upserted(spark, target)
