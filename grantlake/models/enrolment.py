"""Gold enrolment table: pupil counts by endpoint name, state, school network, year and stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from grantlake.operators.joins import salted_lookup
from grantlake.session import stash

YEAR_LEAF = "ano"
STAGE_LEAF = "etapa"
PUPILS_LEAF = "totais.alunos"


def aggregate_enrolment(
    requests_df: DataFrame,
    responses_df: DataFrame,
    states_df: DataFrame,
    municipalities_df: DataFrame,
) -> DataFrame:
    """Aggregate `parse_latest_responses` output over each endpoint name's distinct paths.

    Municipalities are rolled up to their states. Totals are never summed across names or networks,
    which could double-count pupils. Each response is pre-aggregated once, before it is joined to
    the names that request it.
    """
    totals_df = salted_lookup(
        stash(_resolve_path_locations(requests_df, municipalities_df)),
        _aggregate_path_totals(responses_df),
        ["path"],
    )
    group_keys = ("name", "uf", "rede", "ano", "etapa")
    return (
        totals_df.filter(isnotnull("records"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("answers"),
            F.sum("records").alias("records"),
            F.sum("pupils").alias("pupils"),
        )
        .join(states_df.select("uf", col("nome").alias("state_name")), "uf", "left")
        .select(
            *group_keys[:2],
            "state_name",
            *group_keys[2:],
            "answers",
            "records",
            "pupils"
        )
    )


def _resolve_path_locations(
    requests_df: DataFrame, municipalities_df: DataFrame
) -> DataFrame:
    """Resolve the state and network per name and path. Each is null unless all requests agree."""

    def common_value_or_null(value: Column) -> Column:
        return when(
            bool_and(value.isNotNull()) & (F.min(value) == F.max(value)), F.min(value)
        )

    state_lookup_df = municipalities_df.select("municipio", col("uf").alias("home_uf"))
    return (
        requests_df.filter(col("name") != "")
        .join(state_lookup_df, "municipio", "left")
        .groupBy("name", "path")
        .agg(
            common_value_or_null(coalesce("home_uf", "uf")).alias("uf"),
            common_value_or_null(col("rede")).alias("rede"),
        )
    )


def _aggregate_path_totals(responses_df: DataFrame) -> DataFrame:
    def get_field(name: str) -> Column:
        return try_element_at("record", lit(name))

    def parse_int_field(name: str) -> Column:
        return when(
            get_field(name).rlike(r"\A[0-9]{1,9}\z"), get_field(name).try_cast("int")
        )

    return (
        responses_df.select("path", explode(array_compact("records")).alias("record"))
        .groupBy(
            "path",
            parse_int_field(YEAR_LEAF).alias("ano"),
            get_field(STAGE_LEAF).alias("etapa"),
        )
        .agg(
            count("*").alias("records"),
            F.sum(parse_int_field(PUPILS_LEAF)).alias("pupils"),
        )
    )
