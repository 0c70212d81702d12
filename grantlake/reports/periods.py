"""Totals over calendar periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    col,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    make_date,
    sequence,
    transform,
    when,
)

from grantlake.functions import dates
from grantlake.models.silver import read_releases
from grantlake.operators.rows import scalar_aggregate
from grantlake.session import materialize

WHOLE_YEAR = "Ano"


def period_totals(releases: DataFrame) -> DataFrame:
    """Aggregate dated releases by year, semester, quarter, two-month period and month.

    Five distinct counts would shuffle every scholarship five times. Instead, each is shuffled once
    per year with a bitmask of its active months, and a second grouping set computes monthly sums.
    """
    dated_releases = releases.filter(isnotnull("day")).select(
        F.year("day").alias("ano"), F.month("day").alias("month"), "id_bolsa", "amount"
    )
    is_monthly_total = isnotnull("month")
    return (
        dated_releases.withColumn("month_bit", expr("shiftleft(1, month)"))
        .groupingSets(
            [["ano", "month"], ["ano", "id_bolsa"]], "ano", "month", "id_bolsa"
        )
        .agg(
            bit_or("month_bit").alias("months"),
            count("*").alias("awards"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("ano", "months")
        .agg(
            F.sum(when(is_monthly_total, col("awards"))).alias("awards"),
            count("id_bolsa").alias("scholarships"),
            F.sum(when(is_monthly_total, col("amount"))).alias("total_amount"),
        )
        .withColumn("period_label", explode(_period_labels(col("ano"), col("months"))))
        .groupBy("ano", "period_label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("awards", "scholarships", "total_amount")
            )
        )
    )


def aggregate_programme_months(releases: DataFrame) -> DataFrame:
    """Aggregate by programme and ``month`` over the overall date range, filling gaps with 0.

    ``month`` is a `month_index`. The length of a programme's series is bounded by the date range,
    not by its input row count.
    """
    monthly_totals = materialize(
        releases.dropna(subset=["programme", "day"])
        .groupBy("programme", dates.month_index(col("day")).alias("month"))
        .agg(count("*").alias("awards"), F.sum("amount").alias("total_amount"))
    )
    all_months = scalar_aggregate(
        monthly_totals, sequence(F.min("month"), F.max("month"))
    )
    return (
        monthly_totals.select("programme")
        .distinct()
        .withColumn("months", all_months)
        .select("programme", explode("months").alias("month"))
        .join(monthly_totals, ["programme", "month"], "left")
        .fillna(0, ["awards", "total_amount"])
    )


def release_series(releases: DataFrame) -> DataFrame:
    """Add year-to-date and trailing twelve-month amounts to `aggregate_programme_months`."""
    month_start = dates.month_start(col("month"))
    programme_window = Window.partitionBy("programme").orderBy("month")
    ytd_window = Window.partitionBy("programme", F.year(month_start)).orderBy("month")
    return aggregate_programme_months(releases).select(
        "programme",
        dates.year_month(month_start).alias("ano_mes"),
        "awards",
        "total_amount",
        F.sum("total_amount").over(ytd_window).alias("year_to_date"),
        F.sum("total_amount")
        .over(programme_window.rowsBetween(-11, 0))
        .alias("trailing_12"),
    )


def calendar_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate awards, scholarships and amounts at every calendar granularity."""
    return period_totals(read_releases(spark, data_dir))


def monthly_release_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series with running totals for each programme."""
    return release_series(read_releases(spark, data_dir))


def _period_labels(year: Column, month_mask: Column) -> Column:
    """Return the labels of all periods that contain a month set in the bitmask."""

    def get_month_labels(month: Column) -> Column:
        month_start = make_date(year, month, lit(1))
        formatters = (
            dates.semester_label,
            dates.quarter_label,
            dates.bimester_label,
            dates.padded_month,
        )
        return array(
            lit(WHOLE_YEAR), *(formatter(month_start) for formatter in formatters)
        )

    active_months = F.filter(
        sequence(lit(1), lit(12)), lambda month: bit_get(month_mask, month) == 1
    )
    return array_distinct(flatten(transform(active_months, get_month_labels)))
