"""Forecast each programme's monthly releases using a linear trend and monthly seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    regr_sxx,
    regr_sxy,
    try_divide,
)

from grantlake.functions.dates import month_start, year_month
from grantlake.models.silver import read_releases
from grantlake.reports.periods import aggregate_programme_months

# Separating trend from seasonality requires two observations of every calendar month.
MIN_MONTHS = 24


def next_twelve_months(releases: DataFrame) -> DataFrame:
    """Fit each programme's time series by least squares and forecast twelve months ahead.

    With one intercept per calendar month, the slope is the pooled within-month regression slope.
    All programmes can therefore be fitted in one aggregation, without a solver.
    """
    month = col("month")
    programme_window = Window.partitionBy("programme")
    seasonal_stats = (
        aggregate_programme_months(releases.filter(isnotnull("amount")))
        .groupBy("programme", month % 12)
        .agg(
            count("*").alias("months"),
            avg(month).alias("mean_month"),
            avg("total_amount").alias("mean_amount"),
            regr_sxx("total_amount", month).alias("sxx"),
            regr_sxy("total_amount", month).alias("sxy"),
            (F.max(month) + 12).alias("next_month"),
        )
    )
    trend = try_divide(
        F.sum("sxy").over(programme_window), F.sum("sxx").over(programme_window)
    )
    months_from_mean = col("next_month") - col("mean_month")
    return (
        seasonal_stats.withColumns(
            {"monthly_trend": trend, "history": F.sum("months").over(programme_window)}
        )
        .filter(col("history") >= MIN_MONTHS)
        .select(
            "programme",
            year_month(month_start(col("next_month"))).alias("ano_mes"),
            (col("mean_amount") + col("monthly_trend") * months_from_mean).alias(
                "forecast_amount"
            ),
            "monthly_trend",
        )
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each programme's releases for the next twelve months."""
    return next_twelve_months(read_releases(spark, data_dir))
