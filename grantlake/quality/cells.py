"""Column profiles and cast failures for raw award values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, when

from grantlake.functions.text import is_blank
from grantlake.models.silver import get_failed_value, get_rejected_awards
from grantlake.sources.tables import read_table


def count_cast_failures(raw: DataFrame) -> DataFrame:
    """Count the occurrences of each value that fails a silver cast, with an example record id."""
    return (
        get_rejected_awards(raw)
        .withColumn("column_name", explode("failed_columns"))
        .groupBy("column_name", get_failed_value(col("column_name")).alias("raw_value"))
        .agg(F.count("*").alias("occurrences"), F.min("_id").alias("example_id"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact profiles of an all-string table's columns, shuffling distinct values once."""
    value, count = col("value"), col("count")
    most_frequent = F.min(when(~is_blank(value), struct(-count, value, count)))
    profiles = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(is_blank(value), count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )
    # Return a row for every column even when the table is empty.
    column_names = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    return column_names.join(profiles, "column_name", "left").fillna(
        0, [name for name in profiles.columns if name.endswith("_count")]
    )


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every year, amount and date value that would cause silver to reject its row."""
    return count_cast_failures(read_table(spark, data_dir, "award_records"))


def awards_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed awards: nulls, blanks, distinct values, length and most frequent value."""
    return profile_columns(read_table(spark, data_dir, "award_records"))
