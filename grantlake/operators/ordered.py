"""Skew-resistant running aggregates, lag and lead that never sort a whole key in one task.

A regular window shuffles all rows of a key to one task. Here the rows are range-partitioned into
roughly equal sizes, and the window runs within each range. Only a range's first and last key can
span other ranges, so the carry-over values take at most two rows per range and are broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from grantlake.session import materialize


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per range partition.

    ``over`` evaluates it over a window, ``summary`` aggregates a range to one value (given the sort
    key), and ``combine`` merges the result within a range with the carry-over from other ranges.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> Scan:
    """Sum ``value`` over the key's preceding rows; 0 for the first row."""
    return Scan(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summary=lambda column, _: F.sum(column),
        combine=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def sum_after(value: Column) -> Scan:
    """Sum the integer ``value`` over the key's following rows; 0 for the last row."""

    # Spark recomputes an unbounded following frame for every row, so subtract the running sum from
    # the total instead.
    def sum_following(column: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(column).over(full_frame) - F.sum(column).over(running_frame)

    return replace(sum_before(value), over=sum_following)


def max_before(value: Column) -> Scan:
    """Return the maximum non-null ``value`` over the key's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summary=lambda column, _: F.max(column),
        combine=greatest,
    )


def lag_value(value: Column) -> Scan:
    """Return ``value`` from the key's previous row. ``value`` must be non-null."""
    return Scan(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> Scan:
    """Return ``value`` from the key's next row. ``value`` must be non-null."""
    return Scan(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each key's rows in ascending ``order``.

    Rows must be unique on ``keys`` and ``order`` combined, so aggregate duplicates into counts
    first. If ``keys`` is empty, the scan runs over the whole table.
    """
    if not keys:
        with_constant_key = rows.withColumn("_whole", lit(0))
        return scan_in_order(with_constant_key, ["_whole"], order, **scans).drop(
            "_whole"
        )

    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_key", struct(*keys))

    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    scanned = partitioned.withColumns(
        {name: scan.over(scan.value, local_window) for name, scan in scans.items()}
    )
    carries = _compute_range_carries(partitioned, order, scans)
    return scanned.join(broadcast(carries), ["_range", "_key"], "left").select(
        *rows.columns,
        *(
            scan.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def _compute_range_carries(
    partitioned: DataFrame, order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    """Compute carry-over values for each range's first and last key: at most two rows per range."""
    boundary_keys = partitioned.groupBy("_range").agg(
        F.min("_key").alias("_low"), F.max("_key").alias("_high")
    )
    sort_key = struct(*order)
    cross_range_window = Window.partitionBy("_key").orderBy("_range")
    return (
        partitioned.join(broadcast(boundary_keys), "_range")
        .filter((col("_key") == col("_low")) | (col("_key") == col("_high")))
        .groupBy("_range", "_key")
        .agg(
            *(
                scan.summary(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        .select(
            "_range",
            "_key",
            *(
                scan.over(col(name), cross_range_window).alias(f"_carried_{name}")
                for name, scan in scans.items()
            ),
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
