"""Silver layer: awards with the year, amount and date cast to their types.

A row is valid if each of these three cells either casts successfully or is missing. Text columns
are unchanged, so ids keep their padding and leading zeros. Rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, isnull, when

from grantlake.functions.casts import to_amount, to_release_date, to_year
from grantlake.functions.text import is_missing, normalize_label
from grantlake.operators.rows import with_computed
from grantlake.sources.tables import AWARD_COLUMNS, read_table

CASTS = {
    "ano": to_year,
    "valortotalprevisto": to_amount,
    "datadisponibilizacao": to_release_date,
}

# Maps raw award column names to the names used in silver and downstream layers.
COLUMN_RENAMES = {
    "_id": "id",
    "idbolsa": "id_bolsa",
    "datadisponibilizacao": "data_disponibilizacao",
}


def cast_valid_awards(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return valid rows with the nine silver columns, followed by any ``extra_columns``."""
    columns = (
        col(_typed_column_name(name) if name in CASTS else name).alias(
            COLUMN_RENAMES.get(name, name)
        )
        for name in AWARD_COLUMNS
    )
    return _with_casts(raw_df).filter(~_is_malformed()).select(*columns, *extra_columns)


def with_failed_columns(raw_df: DataFrame) -> DataFrame:
    """Add ``failed_columns``, an array naming the columns that failed to cast."""
    return _add_failed_columns(_with_casts(raw_df))


def get_rejected_awards(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `cast_valid_awards`, with their ``failed_columns``."""
    return _add_failed_columns(_with_casts(raw_df).filter(_is_malformed()))


def get_failed_value(column_name: Column) -> Column:
    """Return a rejected row's raw value for the given failed column."""
    return coalesce(*(when(column_name == name, col(name)) for name in CASTS))


def to_releases(silver_df: DataFrame) -> DataFrame:
    """Project silver for reporting, with short column names and labels normalized for grouping."""
    return silver_df.select(
        "id",
        "id_bolsa",
        "ano",
        col("valortotalprevisto").alias("amount"),
        col("data_disponibilizacao").alias("day"),
        normalize_label("programa").alias("programme"),
        normalize_label("instituicaoexecutora_sigla").alias("institution"),
        normalize_label("bolsista").alias("holder"),
    )


def read_silver(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read and cast the awards in ``data_dir``, for jobs that run without a warehouse."""
    return cast_valid_awards(read_table(spark, data_dir, "award_records", spread))


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the awards in ``data_dir`` with the reporting schema of `to_releases`."""
    return to_releases(read_silver(spark, data_dir))


def _typed_column_name(name: str) -> str:
    return f"_typed_{name}"


def _with_casts(raw_df: DataFrame) -> DataFrame:
    return with_computed(
        raw_df,
        **{_typed_column_name(name): cast(col(name)) for name, cast in CASTS.items()},
    )


def _cast_failed(name: str) -> Column:
    return isnull(_typed_column_name(name)) & ~is_missing(name)


def _is_malformed() -> Column:
    year_failed, amount_failed, date_failed = map(_cast_failed, CASTS)
    return year_failed | amount_failed | date_failed


def _add_failed_columns(typed_df: DataFrame) -> DataFrame:
    failed_names = array(*(when(_cast_failed(name), name) for name in CASTS))
    return typed_df.withColumn("failed_columns", array_compact(failed_names)).drop(
        *map(_typed_column_name, CASTS)
    )
