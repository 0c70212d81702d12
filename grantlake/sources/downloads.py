"""Read CSV and JSON downloads as tables: check that they parse and render them as CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, size, transform

from grantlake.functions import csv
from grantlake.functions.json_records import flatten_to_table, count_records
from grantlake.operators.rows import with_computed
from grantlake.sources.csv_payloads import parse_csv_files
from grantlake.sources.json_payloads import decode_json_payloads

_DOWNLOAD_COLUMNS = ("url", "fetched_at", "payload_id")


def summarize_downloads(payloads: DataFrame) -> DataFrame:
    """Return each download's record count as ``file_records``, or null if it is unreadable."""
    json_counts = decode_json_payloads(payloads).select(
        *_DOWNLOAD_COLUMNS, count_records("text").alias("file_records")
    )
    csv_counts = _parse_csv_tables(payloads).select(*_DOWNLOAD_COLUMNS, size("records"))
    all_counts = json_counts.union(csv_counts).union(
        payloads.select(*_DOWNLOAD_COLUMNS, lit(None))
    )
    return all_counts.groupBy(*_DOWNLOAD_COLUMNS).agg(
        F.max("file_records").alias("file_records")
    )


def render_download_lines(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each readable download's ``header`` and its records as comma-separated ``lines``."""
    lines = transform(
        "records", lambda record: csv.to_comma_separated(record, col("delimiter"))
    )
    csv_tables = _parse_csv_tables(payloads).select(
        *passthrough_cols, "header", lines.alias("lines")
    )
    json_tables = with_computed(
        decode_json_payloads(payloads), table=flatten_to_table("text")
    )
    return csv_tables.union(
        json_tables.filter(isnotnull("table.lines")).select(
            *passthrough_cols, "table.*"
        )
    )


def _parse_csv_tables(payloads: DataFrame) -> DataFrame:
    valid_records = csv.extract_records_within_width(
        col("text"), col("delimiter"), size("header")
    )
    return (
        parse_csv_files(payloads)
        .filter(size("header") > 0)
        .withColumn("records", valid_records)
    )
