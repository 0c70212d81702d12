"""Classify recorded downloads by file format and select the latest one for each URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    when,
    zeroifnull,
)

from grantlake.functions.http import SUPPORTED_FORMATS, detect_file_format, is_error
from grantlake.operators.rows import latest_per_key
from grantlake.sources.catalogs import catalog_resources
from grantlake.sources.tables import read_table


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add each download's ``file_format``, ``usable`` flag and ``size_bytes``."""
    file_format = detect_file_format(col("status"), col("content_type"), col("url"))
    return payloads.withColumns(
        {
            "file_format": file_format,
            "usable": file_format.isin(*SUPPORTED_FORMATS),
            "size_bytes": zeroifnull(length("content")).cast("bigint"),
        }
    )


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest download for each URL, even if it failed and an earlier one succeeded."""
    return latest_per_key(payloads, ["url"], "fetched_at", "payload_id")


def checksum(content: Column | str) -> Column:
    """Return the SHA-256 hex digest, treating null content as empty."""
    return sha2(coalesce(content, lit(b"")), 256)


def build_download_manifest(resources: DataFrame, payloads: DataFrame) -> DataFrame:
    """Resolve each listed URL to its latest download. Only digests are shuffled, not contents."""
    succeeded = ~is_error(col("status"))
    download = struct(
        "fetched_at",
        "payload_id",
        when(succeeded, "ok").otherwise("http_error").alias("outcome"),
        when(succeeded, col("size_bytes")).alias("size_bytes"),
        when(succeeded, checksum("content")).alias("sha256"),
    )
    fetched_urls = (
        classify_payloads(payloads)
        .groupBy("url")
        .agg(count("*").alias("attempts"), F.max(download).alias("latest"))
    )
    listed_urls = (
        resources.filter(col("url") != "")
        .groupBy("url")
        .agg(count("*").alias("resources"))
    )
    return listed_urls.join(fetched_urls, "url", "left").select(
        "url",
        "resources",
        zeroifnull("attempts").alias("attempts"),
        "latest.payload_id",
        coalesce("latest.outcome", lit("not_fetched")).alias("outcome"),
        "latest.size_bytes",
        "latest.sha256",
    )


def payload_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as JSON, CSV or rejected."""
    return classify_payloads(read_table(spark, data_dir, "file_payloads")).select(
        "payload_id", "url", "file_format", (~col("usable")).alias("rejected")
    )


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every URL in the catalogs with the outcome, size and checksum of its download."""
    payloads = read_table(spark, data_dir, "file_payloads")
    return build_download_manifest(catalog_resources(spark, data_dir), payloads)
