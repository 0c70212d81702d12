"""Funding reports by budget year: institution rankings, programme growth and concentration."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from grantlake.functions.casts import to_exact_decimal, round_to_cents
from grantlake.models.silver import read_releases
from grantlake.operators.ranks import rank_values
from grantlake.session import materialize

ONE_CENT = 0.01


def top_institutions(releases: DataFrame, places: int = 10) -> DataFrame:
    """Rank each year's institutions by total rounded to cents. Ties share a rank and are kept."""
    totals = materialize(
        releases.dropna(subset=["ano", "institution", "amount"])
        .groupBy("ano", "institution")
        .agg(
            count("*").alias("awards"),
            F.sum(to_exact_decimal(col("amount"))).alias("total"),
        )
    )
    year_totals = totals.groupBy("ano").agg(F.sum("total").alias("year_total"))
    total = col("total")
    year_total = col("year_total")
    # Spark also applies the rank limit before the shuffle, so only top-N candidates are shuffled.
    rank = F.rank().over(
        Window.partitionBy("ano").orderBy(round_to_cents(total).desc())
    )
    share = when(
        round_to_cents(year_total) != 0,
        total.cast("double") / year_total.cast("double"),
    )
    return (
        totals.withColumn("place", rank)
        .filter(col("place") <= places)
        .join(year_totals, "ano")
        .select(
            "ano",
            "institution",
            "place",
            "awards",
            total.cast("double").alias("total_amount"),
            share.alias("amount_share"),
        )
    )


def yearly_growth(releases: DataFrame) -> DataFrame:
    """Compare each programme's amount and scholarships with the immediately preceding year."""

    def previous_year_window(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("ano").rangeBetween(-1, -1)

    # In both windows, each partition has only one row per budget year.
    carried_over = count("id_bolsa").over(previous_year_window("programme", "id_bolsa"))
    previous_amount = col("previous_amount")
    return (
        releases.dropna(subset=["programme", "ano"])
        .groupBy("programme", "id_bolsa", "ano")
        .agg(F.sum(to_exact_decimal(col("amount"))).alias("amount"))
        .withColumn("continued", carried_over)
        .groupBy("programme", "ano")
        .agg(
            zeroifnull(F.sum("amount").cast("double")).alias("total_amount"),
            count("id_bolsa").alias("scholarships"),
            F.sum("continued").alias("carried_over"),
        )
        .withColumn(
            "previous_amount",
            F.max("total_amount").over(previous_year_window("programme")),
        )
        .withColumn(
            "growth_factor",
            when(previous_amount >= ONE_CENT, col("total_amount") / previous_amount),
        )
    )


def concentration(releases: DataFrame) -> DataFrame:
    """Compute each year's exact Gini coefficient and top-decile share of scholarship totals.

    In the sum of pairwise differences, each total is added once per smaller total and subtracted
    once per larger total, so the sum can be computed from ranks without a self-join.
    """
    totals = materialize(
        releases.filter(col("amount") > 0)
        .dropna(subset=["ano", "id_bolsa"])
        .groupBy("ano", "id_bolsa")
        .agg(F.sum("amount").alias("total"))
        .drop("id_bolsa")
    )
    total, num_below, num_equal, num_above = map(
        col, ("total", "below", "equal", "above")
    )
    decile_size = ceil((num_below + num_equal + num_above) / 10)
    num_in_top_decile = greatest(lit(0), least(num_equal, decile_size - num_above))
    num_scholarships = F.sum(num_equal)
    year_total = F.sum(total * num_equal)
    return (
        rank_values(totals, ["ano"], "total")
        .groupBy("ano")
        .agg(
            num_scholarships.alias("scholarships"),
            year_total.alias("total_amount"),
            (
                F.sum(total * num_equal * (num_below - num_above))
                / (num_scholarships * year_total)
            ).alias("gini"),
            (F.sum(total * num_in_top_decile) / year_total).alias("top_decile_share"),
        )
    )


def institution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten institutions with the largest planned amount in each budget year."""
    return top_institutions(read_releases(spark, data_dir))


def programme_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each programme's year-over-year growth by budget year."""
    return yearly_growth(read_releases(spark, data_dir))


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each budget year's funding is across scholarships."""
    return concentration(read_releases(spark, data_dir))
