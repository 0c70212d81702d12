"""Helpers for per-key deduplication and evaluating expressions only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, desc, inline, row_number, struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the first row per key in the given order.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input
    partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def latest_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Keep the row with the greatest values in the ``order`` columns for each key."""
    return first_per_key(rows, keys, *map(desc, order))


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that references it, which could parse
    the same document several times. Generator output is not inlined.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(computed)))


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``rows`` as a scalar subquery."""
    return rows.agg(aggregate).scalar()
