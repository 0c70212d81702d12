"""Audit reports: amount outliers, overlapping scholarships, name ranks and a stratified sample."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from grantlake.functions.casts import round_to_cents
from grantlake.functions.text import dictionary_key, is_blank
from grantlake.models.gold import filter_named_awards
from grantlake.models.silver import read_releases, read_silver
from grantlake.operators.joins import salted_lookup
from grantlake.operators.ordered import scan_in_order, sum_before
from grantlake.operators.ranks import expand_numbered, find_middle_values
from grantlake.session import materialize, stash

# Placeholder values entered when the holder is unknown.
PLACEHOLDER_NAMES = ("NULL", "NA")

_STRATUM_COLUMNS = ["programme", "ano"]


def outliers(releases: DataFrame, factor: int = 10) -> DataFrame:
    """Return amounts above ``factor`` times the exact lower median of their programme and year."""
    positive_releases = stash(
        releases.filter(col("amount") > 0)
        .dropna(subset=_STRATUM_COLUMNS)
        .select("id", "id_bolsa", *_STRATUM_COLUMNS, "amount")
    )
    amount = col("amount")
    median = col("lower_middle")
    return (
        salted_lookup(
            positive_releases,
            stash(find_middle_values(positive_releases, _STRATUM_COLUMNS, "amount")),
            _STRATUM_COLUMNS,
        )
        .filter(round_to_cents(amount) > factor * round_to_cents(median))
        .select(
            *positive_releases.columns,
            median.alias("median_amount"),
            (amount / median).alias("ratio")
        )
    )


def overlapping_holders(releases: DataFrame) -> DataFrame:
    """Find holders with concurrent scholarships, with their peak count and days of overlap.

    Uses a sweep line: each scholarship emits +1 on its first day and -1 on the day after its last.
    Events are pre-aggregated by day, so even a heavily skewed name, such as a placeholder, has at
    most one row per day in the window.
    """

    def make_event(day: Column, delta: int) -> Column:
        return struct(day.alias("day"), lit(delta).alias("change"))

    holder_window = Window.partitionBy("holder").orderBy("day")
    active_count = col("held")
    return (
        releases.filter(
            isnotnull("day")
            & ~is_blank("id_bolsa")
            & ~col("holder").isin(*PLACEHOLDER_NAMES)
        )
        .groupBy("holder", "id_bolsa")
        .agg(
            array(
                make_event(F.min("day"), 1), make_event(date_add(F.max("day"), 1), -1)
            ).alias("steps")
        )
        .select("holder", inline("steps"))
        .groupBy("holder", "day")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
        .withColumns(
            {
                "held": F.sum("change").over(holder_window),
                "lasts": datediff(lead("day").over(holder_window), "day"),
            }
        )
        .groupBy("holder")
        .agg(
            F.sum("begun").alias("scholarships"),
            F.max(active_count).alias("peak"),
            min_by("day", struct(-active_count, "day")).alias("peak_date"),
            F.sum(when(active_count > 1, col("lasts"))).alias("overlap_days"),
        )
        .filter(col("peak") > 1)
    )


def numbered_names(silver: DataFrame) -> DataFrame:
    """Assign row numbers within each scholarship, using the holder dimension's name sort order."""
    name_counts = (
        filter_named_awards(silver)
        .groupBy("id_bolsa", "bolsista")
        .count()
        .withColumn("sort_key", dictionary_key("bolsista"))
    )
    with_offsets = scan_in_order(
        name_counts,
        ["id_bolsa"],
        ["sort_key", "bolsista"],
        earlier=sum_before(col("count")),
    )
    numbered = expand_numbered(
        with_offsets.drop("sort_key"), col("earlier"), col("count"), "rn"
    )
    return numbered.select("id_bolsa", "rn", "bolsista")


def stratified_sample(releases: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Sample ``size`` distinct record ids from each programme and year.

    The ids with the lowest seeded hashes are selected, so the sample is uniform within each stratum
    and independent of row order and partitioning.
    """
    ids = materialize(releases.select(*_STRATUM_COLUMNS, "id").dropna().distinct())
    stratum_sizes = ids.groupBy(*_STRATUM_COLUMNS).agg(count("*").alias("stratum_size"))
    hash_window = Window.partitionBy(*_STRATUM_COLUMNS).orderBy(
        xxhash64(lit(seed), *_STRATUM_COLUMNS, "id"), "id"
    )
    # Spark also applies the row-number limit before the shuffle, so no task gets a whole stratum.
    sampled = ids.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= size
    )
    return sampled.drop("draw").join(stratum_sizes, _STRATUM_COLUMNS)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts far above the median, such as those with a misplaced decimal point."""
    return outliers(read_releases(spark, data_dir))


def concurrent_scholarships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who hold several scholarships at the same time."""
    return overlapping_holders(read_releases(spark, data_dir))


def holder_name_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which name the holder dimension keeps (row number 1) and which it discards."""
    return numbered_names(read_silver(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of records from each programme and year for manual review."""
    return stratified_sample(read_releases(spark, data_dir))
