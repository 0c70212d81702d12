"""Gold layer: an awards fact table with holder, institution and calendar dimensions."""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    weekofyear,
    when,
    year,
)

from grantlake.functions import dates
from grantlake.functions.text import dictionary_key, title_case
from grantlake.models.silver import read_silver
from grantlake.operators.joins import salted_lookup_all
from grantlake.operators.rows import first_per_key

FACT_COLUMNS = ("id", "ano", "id_bolsa", "valortotalprevisto", "data_disponibilizacao")

# Maps each institution dimension column to its source column in silver.
INSTITUTION_COLUMNS = {
    "sigla_instituicao": "instituicaoexecutora_sigla",
    "nome_instituicao": "instituicaoexecutora_nome",
    "programa": "programa",
}


def fact(silver: DataFrame) -> DataFrame:
    """Select each award's measures and dimension keys, keeping rows with null keys."""
    return silver.select(*FACT_COLUMNS)


def clustered_fact(silver: DataFrame) -> DataFrame:
    """Sort the fact table within partitions to enable data skipping on year and date filters.

    Unlike partitioning by year, this needs no shuffle and avoids small files for mistyped years.
    """
    return fact(silver).sortWithinPartitions("ano", "data_disponibilizacao")


def filter_named_awards(silver: DataFrame) -> DataFrame:
    """Keep rows with a scholarship id and a non-empty holder name, even if only whitespace."""
    return silver.filter(isnotnull("id_bolsa") & (col("bolsista") != ""))


def holders(silver: DataFrame) -> DataFrame:
    """Return the first holder name in dictionary order per scholarship. Supports streaming."""
    min_holder = F.min(struct(dictionary_key("bolsista"), "bolsista"))
    return (
        filter_named_awards(silver)
        .groupBy("id_bolsa")
        .agg(min_holder["bolsista"].alias("bolsista"))
    )


def institutions(silver: DataFrame) -> DataFrame:
    """Return one title-cased acronym, name and programme per record id.

    The join key is ``id``, so this dimension is as large as the fact table.
    """
    return deduplicate_institutions(title_case_institutions(silver, "id"), "id")


def title_case_institutions(silver: DataFrame, key: str) -> DataFrame:
    """Title-case the institution columns of rows with a non-null ``key``."""
    title_cased = (
        title_case(source).alias(name) for name, source in INSTITUTION_COLUMNS.items()
    )
    return silver.filter(isnotnull(key)).select(key, *title_cased)


def deduplicate_institutions(institutions_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key: the one whose first non-null value sorts last in dictionary order.

    An all-null row sorts last, so it takes precedence. Ties are broken column by column and then by
    code point, so the result never depends on input order.
    """
    names = list(INSTITUTION_COLUMNS)
    sort_keys = [*map(dictionary_key, [coalesce(*names), *names]), *map(col, names)]
    return first_per_key(
        institutions_df, [key], *(column.desc_nulls_first() for column in sort_keys)
    )


def calendar(silver: DataFrame) -> DataFrame:
    """Build the calendar dimension, with one row per day from the first to last release date."""
    date_range = sequence(
        F.min("data_disponibilizacao"), F.max("data_disponibilizacao")
    )
    days_df = silver.agg(date_range.alias("span")).select(explode("span").alias("data"))
    return days_df.withColumns(build_calendar_columns(col("data")))


def build_calendar_columns(day: Column) -> dict[str, Column]:
    """Build the calendar columns. Weeks follow ISO 8601, but ``ano`` is the calendar year."""
    return {
        "dia": dayofmonth(day),
        "numero_mes": dates.padded_month(day),
        "nome_mes": dates.month_name(day),
        "ano": year(day),
        "nome_dia_semana": dates.weekday_name(day),
        "semana_do_ano": weekofyear(day),
        "bimestre": dates.bimester_label(day),
        "trimestre": dates.quarter_label(day),
        "semestre": dates.semester_label(day),
        "data_formatada": day.cast("string"),
        "ano_mes": dates.year_month(day),
        "chave_ano_mes": dates.year_month(day),
    }


@dataclass(frozen=True)
class Star:
    """Star schema: a fact table and three dimensions, ``derived`` if computed on the fly."""

    fact: DataFrame
    holders: DataFrame
    institutions: DataFrame
    calendar: DataFrame
    derived: bool = False

    @classmethod
    def of(cls, silver: DataFrame) -> "Star":
        """Derive the star schema from a stored silver table without materializing it."""
        return cls(
            fact(silver), holders(silver), institutions(silver), calendar(silver), True
        )

    def joined(self) -> DataFrame:
        """Left join the fact table to all dimensions, returning each fact row exactly once.

        The calendar's year is renamed to ``calendar_year``. ``has_holder``, ``has_institution`` and
        ``has_day`` are true where the dimension has a matching key, and null otherwise.
        """
        # Join the widest dimension late so that its text columns are shuffled only once.
        dimensions = [
            (self.holders.withColumn("has_holder", lit(True)), ["id_bolsa"]),
            (self.institutions.withColumn("has_institution", lit(True)), ["id"]),
        ]
        if self.derived:
            # A derived calendar covers every release date, so compute its columns without a join.
            day = col("data_disponibilizacao")
            calendar_columns = {**build_calendar_columns(day), "has_day": lit(True)}
            calendar_columns["calendar_year"] = calendar_columns.pop("ano")
            masked_columns = {
                name: when(day.isNotNull(), value)
                for name, value in calendar_columns.items()
            }
            return salted_lookup_all(self.fact, dimensions).withColumns(masked_columns)
        calendar_df = self.calendar.withColumn("has_day", lit(True)).withColumnsRenamed(
            {"data": "data_disponibilizacao", "ano": "calendar_year"}
        )
        return salted_lookup_all(
            self.fact, [*dimensions, (calendar_df, ["data_disponibilizacao"])]
        )

    def stacked(self) -> DataFrame:
        """Union all four tables, tagged by ``relation``. The calendar keeps only date and year."""
        tables = {
            "fato_bolsa": self.fact,
            "bolsistas": self.holders,
            "instituicoes": self.institutions,
            "calendario": self.calendar.select("data", "ano"),
        }
        tagged_dfs = (
            df.select(lit(name).alias("relation"), "*") for name, df in tables.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Derive the star schema from the awards in ``data_dir``. Each table reads only its columns."""
    institutions_df = institutions(read_silver(spark, data_dir, spread=True))
    return replace(Star.of(read_silver(spark, data_dir)), institutions=institutions_df)
