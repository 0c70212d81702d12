"""Star schema reports that join the fact table to its dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from grantlake.models.gold import Star, read_star


def quarterly_totals(star: Star) -> DataFrame:
    """Aggregate the fact table by calendar year, quarter and programme, using its dimensions."""
    return (
        star.joined()
        .groupBy(col("calendar_year").alias("ano"), "trimestre", "programa")
        .agg(
            count("*").alias("awards"),
            count_distinct("bolsista").alias("holders"),
            F.sum("valortotalprevisto").alias("total_amount"),
        )
    )


def dimension_coverage(star: Star) -> DataFrame:
    """Count fact rows per budget year, and how many of them have a match in each dimension."""
    return (
        star.joined()
        .groupBy("ano")
        .agg(
            count("*").alias("awards"),
            F.sum("valortotalprevisto").alias("total_amount"),
            count("has_holder").alias("with_holder"),
            count("has_institution").alias("with_institution"),
            count("has_day").alias("with_day"),
        )
    )


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report awards, holders and planned amount by year, quarter and programme."""
    return quarterly_totals(read_star(spark, data_dir))


def star_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension coverage, showing how many awards a filter on each dimension would drop."""
    return dimension_coverage(read_star(spark, data_dir))
