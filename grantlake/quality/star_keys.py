"""Tests for the star schema's primary and foreign key constraints, which Parquet cannot enforce."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from grantlake.models.gold import Star, read_star


def count_key_violations(
    fact: DataFrame, foreign_key: str, dimension: DataFrame, primary_key: str
) -> DataFrame:
    """Return one row of null, orphan and duplicate key counts for a fact table and its dimension.

    ``nulls`` and ``orphans`` count fact rows; ``fact_repeats`` and ``dimension_repeats`` count
    keys. Both sides are aggregated by key before the join, so hot keys do not cause skew.
    """

    def count_by_key(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
        return df.groupBy(col(key_col).alias("key")).agg(count("*").alias(count_col))

    fact_count = col("used")
    dimension_count = col("defined")
    has_key = isnotnull("key")
    return (
        count_by_key(fact, foreign_key, "used")
        .join(count_by_key(dimension, primary_key, "defined"), "key", "full")
        .agg(
            F.sum(when(~has_key, fact_count)).alias("nulls"),
            F.sum(when(has_key & dimension_count.isNull(), fact_count)).alias(
                "orphans"
            ),
            count_if(has_key & (fact_count > 1)).alias("fact_repeats"),
            count_if(dimension_count > 1).alias("dimension_repeats"),
        )
        .fillna(0)
    )


def star_tests(star: Star) -> DataFrame:
    """Run all key tests and return each one's ``failures`` count, without failing fast."""
    violation_counts = [
        count_key_violations(star.fact, "id", star.institutions, "id").select(
            col("nulls").alias("id_not_null"),
            col("fact_repeats").alias("id_unique"),
            col("orphans").alias("instituicoes_relationship"),
            col("dimension_repeats").alias("instituicoes_unique"),
        ),
        count_key_violations(star.fact, "id_bolsa", star.holders, "id_bolsa").select(
            col("nulls").alias("id_bolsa_not_null"),
            col("orphans").alias("bolsistas_relationship"),
            col("dimension_repeats").alias("bolsistas_unique"),
        ),
        count_key_violations(
            star.fact, "data_disponibilizacao", star.calendar, "data"
        ).select(
            col("nulls").alias("date_not_null"),
            col("orphans").alias("calendario_relationship"),
            col("dimension_repeats").alias("calendario_unique"),
        ),
    ]
    results = (
        df.unpivot([], df.columns, "test_name", "failures") for df in violation_counts
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, uniqueness and referential integrity tests on the star schema's keys."""
    return star_tests(read_star(spark, data_dir))
