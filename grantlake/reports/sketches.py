"""Approximate aggregates from compact, mergeable sketches, for low-latency dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
)

from grantlake.models.silver import read_releases
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.tables import read_table

HOLDER_SKETCHES = "gold.holder_sketches"
PERCENTILES = (25, 50, 75, 90, 99)
MONITORED_COLUMNS = ("idbolsa", "instituicaoexecutora_sigla", "bolsista")

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def build_holder_sketches(releases: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the holders in each programme and budget year."""
    return (
        releases.dropna(subset=["programme", "ano", "holder"])
        .groupBy("programme", "ano")
        .agg(
            count("*").alias("awards"),
            hll_sketch_agg("holder", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_holders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct holders over a cube of programme and year. A null key marks a total."""
    return sketches.cube("programme", "ano").agg(
        F.sum("awards").alias("awards"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("holders"),
    )


def amount_quantiles(
    releases: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate amount percentiles per programme, as observed values within ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount", probabilities, int(1 / rank_error))
    return (
        releases.dropna(subset=["programme", "amount"])
        .groupBy("programme")
        .agg(
            count("*").alias("awards"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("programme", "awards", explode("quantiles").alias("pct", "amount"))
        .select("programme", "pct", "awards", "amount")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values of string columns that occur in at least a ``min_support`` fraction of rows.

    The first pass finds a bounded set of candidates per column, and the second computes exact
    counts for those only. The long tail of rare values is never shuffled.
    """
    # The sketch holds at most 2 / min_support values per column, which bounds the broadcast size.
    sketch = df.freqItems(list(columns), min_support / 2).toDF(*columns)
    candidates = sketch.unpivot([], list(columns), "column_name", "values").select(
        "column_name", explode("values").alias("value")
    )
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .join(
            broadcast(candidates.withColumn("key_value", col("value"))),
            ["column_name", "value"],
            "left",
        )
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_count"))
    )
    total_count = F.sum("estimated_count").over(Window.partitionBy("column_name"))
    return (
        counts.withColumn("share", col("estimated_count") / total_count)
        .filter(isnotnull("key_value") & (col("share") >= min_support))
        .drop("share")
    )


def approx_distinct_holders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish holder sketches per programme and year, and estimate all totals from them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = build_holder_sketches(read_releases(spark, data_dir))
    return estimate_distinct_holders(warehouse.publish(HOLDER_SKETCHES, sketches))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of each programme's planned amounts."""
    return amount_quantiles(read_releases(spark, data_dir))


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as umbrella quotas, large institutions and placeholder names."""
    return find_frequent_values(
        read_table(spark, data_dir, "award_records"), MONITORED_COLUMNS
    )
