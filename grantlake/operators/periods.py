"""Range joins between periods and events of the same key, without a per-key cross join.

Keys with few periods use a direct join with a time filter. For all other keys, a single ordered
scan numbers the events and finds the range of event numbers each period covers. This reduces the
range join to an equi-join on key and event number, which distributes even a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, struct

from grantlake.operators.joins import salted_lookup, salted_semi_join, salted_anti_join
from grantlake.operators.ordered import scan_in_order, sum_before
from grantlake.operators.ranks import expand_numbered
from grantlake.operators.rows import latest_per_key
from grantlake.session import run_concurrently, stash

MAX_DIRECT_JOIN_PERIODS = 256

_EVENT_COLUMNS = ("key", "event", "time")


def join_events_to_periods(
    periods: DataFrame,
    events: DataFrame,
    last_only: bool = False,
    few_periods: int = MAX_DIRECT_JOIN_PERIODS,
) -> DataFrame:
    """Return ``key``, ``period`` and ``event`` for all events in each period, or only the latest.

    ``periods`` has a ``key``, a ``period`` id, a ``start`` and an exclusive ``end``. ``events`` has
    a ``key``, an ``event`` id that breaks ties, and a ``time``; its other columns are passed
    through. Both inputs are deduplicated. ``few_periods`` is the maximum number of periods per key
    for a direct join; it affects only the join strategy, never the result.
    """

    def stash_periods_and_hot_keys() -> tuple[DataFrame, DataFrame]:
        bounds = (
            F.min(_nulls_first_key("start"))["at"],
            F.max(_nulls_first_key("end"))["at"],
        )
        merged = periods.groupBy("key", "period").agg(*bounds)
        stashed = stash(merged.toDF("key", "period", "start", "end"))
        period_counts = stashed.groupBy("key").count()
        return stashed, stash(
            period_counts.filter(col("count") > few_periods).select("key")
        )

    stash_jobs = [
        stash_periods_and_hot_keys,
        lambda: stash(events.dropDuplicates(list(_EVENT_COLUMNS))),
    ]
    (unique_periods, hot_keys), unique_events = run_concurrently(
        events.sparkSession, stash_jobs
    )
    if hot_keys.isEmpty():
        return _join_by_time_range(unique_periods, unique_events, last_only)
    hot_pairs = stash(
        _join_by_event_number(
            salted_semi_join(unique_periods, hot_keys),
            salted_semi_join(unique_events, hot_keys),
            last_only,
        )
    )
    enriched_hot_pairs = salted_lookup(
        hot_pairs, unique_events.drop("time"), ["key", "event"]
    )
    return _join_by_time_range(
        salted_anti_join(unique_periods, hot_keys), unique_events, last_only
    ).unionByName(enriched_hot_pairs)


def _join_by_time_range(
    periods: DataFrame, events: DataFrame, last_only: bool
) -> DataFrame:
    in_period = (_nulls_first_key("start") <= _nulls_first_key("time")) & (
        _nulls_first_key("time") < _nulls_first_key("end")
    )
    pairs = salted_lookup(events, periods, ["key"]).filter(in_period)
    if last_only:
        pairs = latest_per_key(pairs, ["key", "period"], "time", "event")
    return pairs.select("key", "period", "event", *events.drop(*_EVENT_COLUMNS).columns)


def _join_by_event_number(
    periods: DataFrame, events: DataFrame, last_only: bool
) -> DataFrame:
    bounds = periods.select("key", explode(array("start", "end")), lit(0), "period")
    timeline = bounds.union(events.select("key", "time", lit(1), "event"))
    numbered_timeline = stash(
        scan_in_order(
            timeline.toDF("key", "time", "is_event", "id").distinct(),
            ["key"],
            ["time", "is_event", "id"],
            earlier=sum_before(col("is_event")),
        )
    )
    number_ranges = (
        numbered_timeline.filter(col("is_event") == 0)
        .groupBy("key", col("id").alias("period"))
        .agg(F.min("earlier").alias("before"), F.max("earlier").alias("last"))
    )
    offset = greatest("before", col("last") - 1) if last_only else col("before")
    expanded_periods = stash(
        expand_numbered(number_ranges, offset, col("last") - offset, "number")
    )
    numbered_events = numbered_timeline.filter(col("is_event") == 1).select(
        "key", (col("earlier") + 1).alias("number"), col("id").alias("event")
    )
    return salted_lookup(expanded_periods, numbered_events, ["key", "number"]).select(
        "key", "period", "event"
    )


def _nulls_first_key(time_col: str) -> Column:
    """Wrap a time column in a struct so that null compares less than any other value."""
    return struct(col(time_col).alias("at"))
