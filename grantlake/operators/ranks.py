"""Exact ranks and medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from grantlake.operators.ordered import scan_in_order, sum_after, sum_before
from grantlake.session import get_shuffle_partitions

_NUMBERS_PER_BATCH = 10_000


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank each key's distinct non-null values in ascending order.

    Returns the keys and the value, with the counts of rows ``below``, ``equal`` to and ``above``
    that value.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    equal_count = col("equal")
    return scan_in_order(
        value_counts,
        keys,
        [value_col],
        below=sum_before(equal_count),
        above=sum_after(equal_count),
    )


def find_middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Find each key's ``lower_middle`` and ``upper_middle`` values, equal for an odd row count."""
    return (
        rank_values(df, keys, value_col)
        .filter(F.abs(col("below") - col("above")) <= col("equal"))
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )


def expand_numbered(
    df: DataFrame, offset: Column, num_copies: Column, number_col: str
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering them in ``number_col`` from ``offset + 1``.

    Large counts are split into batches, which are repartitioned before they are exploded.
    """
    batch_start = col("_first")
    last_number = offset + num_copies
    batch_starts = sequence(offset + 1, last_number, lit(_NUMBERS_PER_BATCH))
    numbers = sequence(
        batch_start, least(batch_start + _NUMBERS_PER_BATCH - 1, last_number)
    )
    return (
        df.filter(num_copies > 0)
        .withColumn("_first", explode(batch_starts))
        # Batches are tiny until exploded, so set the partition count to stop AQE coalescing them.
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, batch_start)
        .withColumn(number_col, explode(numbers))
        .drop("_first")
    )
