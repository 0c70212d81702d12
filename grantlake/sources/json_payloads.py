"""Read JSON downloads as flat tables of strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, posexplode

from grantlake.functions import charsets
from grantlake.functions.json_records import flatten_records
from grantlake.operators.rows import with_computed
from grantlake.sources.payloads import classify_payloads
from grantlake.sources.tables import read_table


def decode_json_payloads(payloads: DataFrame) -> DataFrame:
    """Filter to JSON downloads and add their UTF-8 decoded ``text``."""
    files = classify_payloads(payloads).filter(col("file_format") == "json")
    return files.withColumn("text", charsets.decode(col("content"), lit("utf-8")))


def parse_json_files(payloads: DataFrame) -> DataFrame:
    """Filter to JSON downloads and add their ``records`` (null unless a valid array or object)."""
    return with_computed(
        decode_json_payloads(payloads), records=flatten_records("text")
    ).drop("text")


def explode_leaf_cells(files: DataFrame) -> DataFrame:
    """Explode the output of `parse_json_files` into one row per non-null leaf value.

    Arrays are treated as leaves and kept as JSON text.
    """
    return (
        files.select("payload_id", posexplode("records").alias("row", "record"))
        .select(
            "payload_id",
            (col("row") + 1).cast("bigint").alias("row_no"),
            explode("record").alias("column_name", "cell"),
        )
        .filter(isnotnull("cell"))
    )


def json_flatten_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every JSON download as one row per cell, flattening nested objects to dotted names."""
    return explode_leaf_cells(
        parse_json_files(read_table(spark, data_dir, "file_payloads"))
    )
