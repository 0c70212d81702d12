"""Checks for duplicates and sequence gaps in the record ids extracted from the portal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    bit_get,
    bit_or,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    sequence,
    struct,
    when,
)

from grantlake.functions.casts import to_record_number
from grantlake.operators.joins import salted_lookup
from grantlake.operators.ordered import lag_value, scan_in_order
from grantlake.session import stash
from grantlake.sources.tables import AWARD_COLUMNS, read_table

_WORD_BITS = 64


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """List duplicate raw ids, with their number of distinct ``versions`` and differing columns."""
    value_columns = [name for name in AWARD_COLUMNS if name != "_id"]
    # Most ids are unique, so count by id first to filter them out before comparing other columns.
    duplicate_ids = (
        raw.groupBy("_id").agg(count("*").alias("rows")).filter(col("rows") > 1)
    )
    # Wrap each value in a struct so that min and max compare nulls instead of skipping them.
    differing_columns = (
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in value_columns
    )
    return (
        salted_lookup(raw, stash(duplicate_ids), ["_id"])
        .filter(isnotnull("rows"))
        .groupBy(col("_id").alias("id"), *value_columns)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


def find_sequence_gaps(df: DataFrame, number: Column) -> DataFrame:
    """Find the ranges of missing integers between the minimum and maximum ``number``.

    Numbers must be non-negative. They are packed into 64-bit bitmaps before the first shuffle, so
    a dense range shuffles one bit per number and gaps add no cost, regardless of their size.
    """
    bitmaps = (
        df.select(number.alias("number"))
        .dropna()
        .groupBy((col("number") - col("number") % _WORD_BITS).alias("base"))
        .agg(bit_or(expr(f"shiftleft(1L, int(number % {_WORD_BITS}))")).alias("bits"))
    )
    base = col("base")
    present_numbers = F.filter(
        sequence(base, base + _WORD_BITS - 1), lambda _, bit: bit_get("bits", bit) == 1
    )
    with_previous_max = scan_in_order(
        bitmaps, [], ["base"], before=lag_value(array_max(present_numbers))
    )
    adjacent_pairs = arrays_zip(concat(array("before"), "present"), "present")
    return (
        with_previous_max.withColumn("present", present_numbers)
        .select(inline(adjacent_pairs).alias("low", "high"))
        .select(
            (col("low") + 1).alias("gap_start"),
            (col("high") - 1).alias("gap_end"),
            (col("high") - col("low") - 1).alias("gap_size"),
        )
        .filter(col("gap_size") > 0)
    )


def repeated_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record ids landed more than once, distinguishing exact duplicates from conflicts."""
    return find_duplicate_ids(read_table(spark, data_dir, "award_records"))


def record_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of record numbers that never landed, which may indicate missing pages."""
    return find_sequence_gaps(
        read_table(spark, data_dir, "award_records"), to_record_number(col("_id"))
    )
