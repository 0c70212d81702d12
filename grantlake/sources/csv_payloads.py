"""Read CSV downloads with mixed charsets, delimiters and headers as text in a single scan.

Parsing needs no shuffle: each download is one row, parsed by the task that reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from grantlake.functions import charsets, csv
from grantlake.functions.text import empty_to_null
from grantlake.operators.rows import with_computed
from grantlake.session import stash
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.payloads import classify_payloads
from grantlake.sources.tables import read_table

DROPPED_RECORDS = "bronze.dropped_records"


def decode_csv_payloads(payloads: DataFrame) -> DataFrame:
    """Filter to CSV downloads and add ``charset`` and ``text`` (null for an unknown encoding)."""
    files = classify_payloads(payloads).filter(col("file_format") == "csv")
    files = files.withColumn("charset", charsets.normalize_charset(col("encoding")))
    return with_computed(files, text=charsets.decode(col("content"), col("charset")))


def with_dialects(decoded_files: DataFrame) -> DataFrame:
    """Add the ``delimiter`` of each ``text``, its detection ``method``, and the ``header``.

    The method is ``candidate`` if a common delimiter splits the header, ``sniffed`` if another is
    inferred from the first line, and otherwise ``single`` for a single-column file.
    """
    text = col("text")
    candidates = col("candidates")
    files = with_computed(decoded_files, candidates=csv.find_header_delimiters(text))
    files = with_computed(
        files,
        delimiter=coalesce(
            csv.choose_delimiter(text, candidates), csv.sniff_delimiter(text)
        ),
    )
    method = (
        when(size(candidates) > 0, "candidate")
        .when(isnotnull("delimiter"), "sniffed")
        .otherwise("single")
    )
    header = csv.parse_header(text, col("delimiter"))
    return with_computed(files, method=method, header=header).drop("candidates")


def parse_csv_files(payloads: DataFrame) -> DataFrame:
    """Decode the CSV downloads that have a known charset and detect their dialects."""
    return with_dialects(decode_csv_payloads(payloads).filter(isnotnull("charset")))


def build_decoding_report(payloads: DataFrame) -> DataFrame:
    """Decode CSV downloads and flag as ``suspect`` those whose declared charset looks wrong."""
    replacement_count = regexp_count("text", lit(charsets.REPLACEMENT_CHAR)).cast(
        "bigint"
    )
    is_single_byte = col("charset").isin(*charsets.SINGLE_BYTE_CHARSETS)
    is_mislabeled_utf8 = is_single_byte & charsets.is_multibyte_utf8(col("content"))
    return decode_csv_payloads(payloads).select(
        "payload_id",
        "charset",
        col("text").alias("decoded"),
        replacement_count.alias("replacements"),
        ((replacement_count > 0) | is_mislabeled_utf8).alias("suspect"),
    )


def explode_csv_cells(files: DataFrame) -> DataFrame:
    """Explode the output of `parse_csv_files` into one row per cell.

    Records with more fields than the header are dropped, and those with fewer are padded.
    """
    delimiter = col("delimiter")
    valid_records = csv.extract_records_within_width(
        col("text"), delimiter, size("header")
    )
    records = files.select("*", posexplode(valid_records).alias("row", "record"))
    named_fields = arrays_zip(
        "header", csv.fields(col("record"), delimiter).alias("value")
    )
    return records.select(
        "*", posexplode(named_fields).alias("column", "field")
    ).select(
        "payload_id",
        (col("row") + 1).cast("bigint").alias("row_no"),
        (col("column") + 1).alias("column_no"),
        col("field.header").alias("column_name"),
        empty_to_null("field.value").alias("cell"),
    )


def summarize_ragged_records(files: DataFrame) -> DataFrame:
    """Count each file's ``records`` and ``padded`` records, and list its ``dropped_records``."""
    delimiter = col("delimiter")
    column_count = size("header")
    record_stats = transform(
        csv.extract_data_records(col("text"), delimiter),
        lambda record, index: struct(
            (index + 1).cast("bigint").alias("record_no"),
            csv.count_fields(record, delimiter).alias("fields"),
            record.alias("record"),
        ),
    )
    short_records = F.filter("measured", lambda record: record["fields"] < column_count)
    return with_computed(files.filter(column_count > 0), measured=record_stats).select(
        "payload_id",
        size("measured").cast("bigint").alias("records"),
        size(short_records).cast("bigint").alias("padded"),
        F.filter("measured", lambda record: record["fields"] > column_count).alias(
            "dropped_records"
        ),
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every CSV download and flag declared charsets that would corrupt accented text."""
    return build_decoding_report(read_table(spark, data_dir, "file_payloads"))


def delimiter_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter and column count of every CSV download."""
    return parse_csv_files(read_table(spark, data_dir, "file_payloads")).select(
        "payload_id", "delimiter", "method", size("header").alias("column_count")
    )


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every CSV download as one row per cell, without trimming or type inference."""
    return explode_csv_cells(
        parse_csv_files(read_table(spark, data_dir, "file_payloads", spread=True))
    )


def csv_skip_bad_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report ragged record counts for every CSV download and quarantine the dropped records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    summary = stash(
        summarize_ragged_records(
            parse_csv_files(read_table(spark, data_dir, "file_payloads"))
        )
    )
    warehouse.publish(
        DROPPED_RECORDS, summary.select("payload_id", inline("dropped_records"))
    )
    dropped_record_nos = col("dropped_records.record_no")
    dropped_count = size(dropped_record_nos).cast("bigint")
    return summary.select(
        "payload_id",
        "records",
        (col("records") - dropped_count).alias("kept"),
        "padded",
        dropped_count.alias("dropped"),
        array_min(dropped_record_nos).alias("first_dropped"),
    )
