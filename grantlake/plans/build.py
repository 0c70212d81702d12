"""Build the warehouse layers from bronze: raw view, silver table and gold star schema."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, struct

from grantlake.models import bronze, changes, gold, silver
from grantlake.sinks.csv_files import read_csv, write_csv
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.tables import read_table

LANDED_AWARDS = "landing.bolsas_concedidas"
BRONZE = "bronze.bolsas_concedidas"
RAW = "raw.bolsas_concedidas"
SILVER = "silver.bolsas_concedidas"
QUARANTINE = "silver.rejected_awards"
APPLIED_CHANGES = "silver.applied_changes"
FACT = "gold.fato_bolsa"
HOLDERS = "gold.bolsistas"
INSTITUTIONS = "gold.instituicoes"
CALENDAR = "gold.calendario"

MODEL_LAYERS = ("raw", "silver", "gold")
GOLD_MODELS = {
    HOLDERS: gold.holders,
    FACT: gold.clustered_fact,
    INSTITUTIONS: gold.institutions,
    CALENDAR: gold.calendar,
}
AWARD_RELATIONS = (BRONZE, RAW, SILVER, *GOLD_MODELS)


class MalformedAwardsError(ValueError):
    """Raised when a strict build finds values that cannot be cast to their column types."""

    def __init__(self, bad_rows: int, column: str, value: str):
        super().__init__(
            f"{bad_rows} rows cannot be typed, for example {column} = {value!r}"
        )
        self.bad_rows = bad_rows


def load_bronze(
    warehouse: Warehouse, awards: DataFrame, run_id: str | None = None
) -> None:
    """Overwrite the bronze awards table, including its schema, with the landed string data."""
    warehouse.publish(BRONZE, bronze.nullify_missing_cells(awards), run_id)


def build(
    warehouse: Warehouse,
    layers: Collection[str] = MODEL_LAYERS,
    strict: bool = False,
    run_id: str | None = None,
) -> None:
    """Rebuild the selected layers, each from its published upstream layer.

    The build stops at the first failing model: it and all later models keep their existing tables.
    Rerunning with the same ``run_id`` resumes there, skipping relations the run already published.
    """
    if unknown_layers := set(layers) - set(MODEL_LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown_layers)}; choose from {MODEL_LAYERS}"
        )

    def needs_build(relation: str) -> bool:
        return relation.partition(".")[0] in layers and not is_published_by_run(
            warehouse, relation, run_id
        )

    if needs_build(RAW):
        warehouse.publish_view(RAW, BRONZE, run_id)
    if needs_build(SILVER):
        publish_silver(warehouse, warehouse.read(RAW), strict, run_id)
    gold_tables = {
        name: GOLD_MODELS[name](warehouse.read(SILVER))
        for name in filter(needs_build, GOLD_MODELS)
    }
    warehouse.publish_each(gold_tables, run_id)


def is_published_by_run(
    warehouse: Warehouse, relation: str, run_id: str | None
) -> bool:
    """Return whether an earlier attempt of the given run already published the relation."""
    return run_id is not None and warehouse.published_by(relation) == run_id


def publish_silver(
    warehouse: Warehouse,
    raw_df: DataFrame,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite silver with the valid rows of ``raw_df`` and the quarantine table with the rest.

    Previously applied changes are merged back in. If ``strict``, any invalid row raises
    `MalformedAwardsError` instead, before anything is written.
    """
    rejected_df = silver.get_rejected_awards(raw_df)
    if strict:
        _raise_if_rejected(rejected_df)
        rejected_df = rejected_df.filter(lit(False))
    silver_df = silver.cast_valid_awards(raw_df)
    if warehouse.exists(APPLIED_CHANGES):
        silver_df = changes.merge_changes(silver_df, warehouse.read(APPLIED_CHANGES))
    warehouse.publish_all({QUARANTINE: rejected_df, SILVER: silver_df}, run_id)
    return warehouse.read(SILVER)


def stored_star(warehouse: Warehouse) -> gold.Star:
    """Read the published fact and dimension tables."""
    return gold.Star(*map(warehouse.read, (FACT, HOLDERS, INSTITUTIONS, CALENDAR)))


def measure_relations(
    warehouse: Warehouse, relations: Collection[str] = AWARD_RELATIONS
) -> DataFrame:
    """Return each published relation's row count and, where applicable, its total amount."""

    def measure_relation(relation: str) -> DataFrame:
        layer, _, name = relation.partition(".")
        total_amount = (
            F.sum("valortotalprevisto") if relation in (SILVER, FACT) else lit(None)
        )
        return warehouse.read(relation).agg(
            lit(name if layer == "gold" else layer).alias("relation"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            total_amount.cast("double").alias("total_amount"),
        )

    return reduce(DataFrame.unionByName, map(measure_relation, relations))


def warehouse_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the awards as CSV, build every layer from those files, and return counts and totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_path = warehouse.path(LANDED_AWARDS)
    write_csv(read_table(spark, data_dir, "award_records", spread=True), landing_path)
    load_bronze(warehouse, read_csv(spark, landing_path))
    build(warehouse)
    return measure_relations(warehouse)


def raw_awards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the awards into bronze and return the raw layer's view of them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_bronze(warehouse, read_table(spark, data_dir, "award_records"))
    build(warehouse, ["raw"])
    return warehouse.read(RAW)


def silver_awards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the typed awards and quarantine the rows that fail casting."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return publish_silver(warehouse, read_table(spark, data_dir, "award_records"))


def fact_awards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish only the awards fact table, directly from the landed records."""
    return _publish_gold(FACT, silver.read_silver(spark, data_dir), warehouse)


def dim_holders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish only the holder dimension, with one name per scholarship."""
    return _publish_gold(HOLDERS, silver.read_silver(spark, data_dir), warehouse)


def dim_institutions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish only the institution dimension, with one title-cased row per record id."""
    return _publish_gold(
        INSTITUTIONS, silver.read_silver(spark, data_dir, spread=True), warehouse
    )


def dim_calendar(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish only the calendar dimension, with one row per day from first to last release."""
    return _publish_gold(CALENDAR, silver.read_silver(spark, data_dir), warehouse)


def _publish_gold(
    relation: str, silver_df: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(silver_df.sparkSession)
    return warehouse.publish(relation, GOLD_MODELS[relation](silver_df))


def _raise_if_rejected(rejected_df: DataFrame) -> None:
    failed_column = get("failed_columns", 0)
    example = F.min(struct(failed_column, silver.get_failed_value(failed_column)))
    rejected_count, first_example = rejected_df.agg(count("*"), example).first()
    if rejected_count:
        raise MalformedAwardsError(rejected_count, *first_example)
