"""Propose repairs for awards quarantined only because of Brazilian amount and date formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_replace, translate, when

from grantlake.functions.text import matches_pattern, trim_whitespace
from grantlake.models.silver import get_rejected_awards, cast_valid_awards
from grantlake.sources.tables import read_table


def normalize_amount(text: Column) -> Column:
    """Convert ``R$ 1.234,56`` to ``1234.56``, leaving ambiguous values unchanged.

    ``R$ 1.234`` is ambiguous because the dot could be a thousands or a decimal separator.
    """
    without_currency = regexp_replace(text, r"R\$ *", "")
    has_decimal_comma = matches_pattern(
        text, r"(?:R\$ *)?-?(?:\d+|\d{1,3}(?:\.\d{3})+),\d\d?"
    )
    is_prefixed_number = matches_pattern(text, r"R\$ *-?\d+(?:\.\d\d?)?")
    return (
        when(has_decimal_comma, translate(without_currency, ",.", "."))
        .when(is_prefixed_number, without_currency)
        .otherwise(text)
    )


def normalize_date(text: Column) -> Column:
    """Convert ``dd/MM/yyyy`` to ``yyyy-MM-dd``."""
    return regexp_replace(
        trim_whitespace(text), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1"
    )


def repair_awards(quarantine: DataFrame) -> DataFrame:
    """Return the quarantined rows that are valid after normalization, with ``repaired_columns``."""
    normalized = quarantine.withColumns(
        {
            "valortotalprevisto": normalize_amount(col("valortotalprevisto")),
            "datadisponibilizacao": normalize_date(col("datadisponibilizacao")),
        }
    )
    return cast_valid_awards(
        normalized, array_join("failed_columns", ",").alias("repaired_columns")
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose silver rows, for manual approval, by normalizing local amount and date formats."""
    return repair_awards(
        get_rejected_awards(read_table(spark, data_dir, "award_records"))
    )
