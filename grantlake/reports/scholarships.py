"""Scholarship lifecycle reports: release summaries, institutions and cohort retention.

The data is skewed: one umbrella quota can account for a large share of all releases. Windows
therefore never run over a scholarship's raw rows, only over its distinct days or quarters, whose
number is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lag,
    lit,
    sequence,
)

from grantlake.functions.dates import month_index, month_start
from grantlake.models.gold import (
    INSTITUTION_COLUMNS,
    deduplicate_institutions,
    title_case_institutions,
)
from grantlake.models.silver import read_releases, read_silver
from grantlake.operators.ranks import find_middle_values
from grantlake.operators.rows import scalar_aggregate
from grantlake.session import materialize, stash


def summaries(releases: DataFrame) -> DataFrame:
    """Compute each scholarship's counts, date range, longest gap, total and exact median amount."""
    valid_releases = stash(
        releases.select("id_bolsa", "holder", "day", "amount").dropna(subset="id_bolsa")
    )
    totals = valid_releases.groupBy("id_bolsa").agg(
        count("*").alias("awards"),
        count_distinct("holder").alias("holders"),
        F.sum("amount").alias("total_amount"),
    )
    previous_day = lag("day").over(Window.partitionBy("id_bolsa").orderBy("day"))
    periods = (
        valid_releases.select("id_bolsa", "day")
        .distinct()
        .withColumn("gap", datediff("day", previous_day))
        .groupBy("id_bolsa")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return (
        totals.join(periods, "id_bolsa")
        .join(
            find_middle_values(valid_releases, ["id_bolsa"], "amount"),
            "id_bolsa",
            "left",
        )
        .select(
            "id_bolsa",
            "awards",
            "holders",
            "first_date",
            "last_date",
            "longest_gap_days",
            "total_amount",
            ((col("lower_middle") + col("upper_middle")) / 2).alias("median_amount"),
        )
    )


def institution_per_scholarship(silver: DataFrame) -> DataFrame:
    """Select each scholarship's institution by the gold dimension's rule and count ``variants``."""
    # Institutions repeat within a scholarship, so deduplicate before title-casing.
    distinct_institutions = silver.select(
        "id_bolsa", *INSTITUTION_COLUMNS.values()
    ).distinct()
    variants = materialize(
        title_case_institutions(distinct_institutions, "id_bolsa").distinct()
    )
    variant_counts = variants.groupBy("id_bolsa").agg(count("*").alias("variants"))
    return deduplicate_institutions(variants, "id_bolsa").join(
        variant_counts, "id_bolsa"
    )


def retention(releases: DataFrame) -> DataFrame:
    """Compute retention by quarterly cohort. Inactive scholarships may become active again."""
    cohort = col("cohort")
    quarters_since = col("quarters_since")
    active_counts = materialize(
        releases.select(
            "id_bolsa", (month_index(col("day")) / 3).cast("int").alias("quarter")
        )
        .dropna()
        .distinct()
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("id_bolsa")))
        .groupBy("cohort", (col("quarter") - cohort).alias("quarters_since"))
        .agg(count("*").alias("active"))
    )
    cohort_age = (
        scalar_aggregate(active_counts, F.max(cohort + quarters_since)) - cohort
    )
    return (
        active_counts.filter(quarters_since == 0)
        .select("cohort", col("active").alias("cohort_size"), cohort_age.alias("age"))
        .withColumn("quarters_since", explode(sequence(lit(0), "age")))
        .join(active_counts, ["cohort", "quarters_since"], "left")
        .fillna(0, ["active"])
        .select(
            month_start(cohort * 3).alias("cohort"),
            "quarters_since",
            "cohort_size",
            "active",
            (col("active") / col("cohort_size")).alias("retention"),
        )
    )


def scholarship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per scholarship."""
    return summaries(read_releases(spark, data_dir))


def scholarship_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an institution dimension at scholarship grain, far smaller than at record grain."""
    return institution_per_scholarship(read_silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many scholarships in each quarterly cohort have releases in each later quarter."""
    return retention(read_releases(spark, data_dir))
