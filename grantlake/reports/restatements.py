"""Point-in-time daily totals, based only on the changes received up to each day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    zeroifnull,
)

from grantlake.functions.casts import to_exact_decimal
from grantlake.models.changes import CHANGE_ORDER, cast_valid_changes
from grantlake.models.silver import read_silver
from grantlake.operators.joins import salted_lookup
from grantlake.operators.rows import latest_per_key, scalar_aggregate
from grantlake.session import materialize, stash
from grantlake.sources.tables import read_table


def compute_daily_totals(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute budget year totals of the stored ``silver`` table for each day of the change feed.

    No daily snapshots are built. Each change is converted to signed deltas, which are summed as
    decimals so that offsetting amounts cancel exactly.
    """
    daily_changes = materialize(
        latest_per_key(
            changes.withColumn("day", to_date("received_at")),
            ["id", "day"],
            *CHANGE_ORDER
        ).select("id", "day", *CHANGE_ORDER, "withdrawn", "ano", "valortotalprevisto")
    )
    daily_deltas = (
        _original_deltas(silver, daily_changes)
        .union(_change_deltas(daily_changes))
        .dropna(subset=["ano", "day"])
        .groupBy("ano", "day")
        .agg(
            F.sum("sign").alias("awards"),
            F.sum(to_exact_decimal(col("sign") * col("amount"))).alias("amount"),
        )
    )
    year_window = Window.partitionBy("ano").orderBy("day")
    running_totals = daily_deltas.select(
        "ano",
        "day",
        lead("day").over(year_window).alias("next_day"),
        F.sum("awards").over(year_window).alias("awards"),
        zeroifnull(F.sum("amount").over(year_window).cast("double")).alias(
            "total_amount"
        ),
    )
    end_day = coalesce(
        date_sub("next_day", 1), scalar_aggregate(daily_changes, F.max("day"))
    )
    return (
        running_totals.filter(col("awards") > 0)
        .withColumn("days", sequence("day", end_day))
        .select(explode("days").alias("known_on"), "ano", "awards", "total_amount")
    )


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving corrections restated each budget year's totals, day by day."""
    changes = cast_valid_changes(read_table(spark, data_dir, "award_changes"))
    return compute_daily_totals(read_silver(spark, data_dir), changes)


def _original_deltas(silver: DataFrame, daily_changes: DataFrame) -> DataFrame:
    """Return deltas for the original rows, each valid from the first day until its id changes."""
    first_changes = stash(
        daily_changes.groupBy("id").agg(F.min("day").alias("replaced_on"))
    )
    originals = salted_lookup(silver, first_changes, ["id"]).withColumn(
        "day", scalar_aggregate(daily_changes, F.min("day"))
    )
    return _to_signed_deltas(originals)


def _change_deltas(daily_changes: DataFrame) -> DataFrame:
    """Return deltas for changes, each valid until superseded. Stale arrivals are ignored."""
    # Each id has at most one change per day, which bounds the window partition size.
    id_window = Window.partitionBy("id").orderBy("day")
    version = struct(*CHANGE_ORDER)
    effective_changes = (
        daily_changes.withColumn("newest", version == F.max(version).over(id_window))
        .filter("newest")
        .withColumn("replaced_on", lead("day").over(id_window))
    )
    return _to_signed_deltas(effective_changes.filter(~col("withdrawn")))


def _to_signed_deltas(df: DataFrame) -> DataFrame:
    def build_delta(day_column: str, sign: int) -> Column:
        return struct(col(day_column).alias("day"), lit(sign).alias("sign"))

    deltas = inline(array(build_delta("day", 1), build_delta("replaced_on", -1)))
    return df.select("ano", col("valortotalprevisto").alias("amount"), deltas)
