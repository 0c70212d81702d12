"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from grantlake.session import get_partition_count
from grantlake.sources.crawls import CrawlStore

# The columns of the published awards file that the models use.
AWARD_COLUMNS = (
    "_id",
    "ano",
    "instituicaoexecutora_sigla",
    "instituicaoexecutora_nome",
    "programa",
    "idbolsa",
    "bolsista",
    "valortotalprevisto",
    "datadisponibilizacao",
)

_AWARD_SCHEMA = ", ".join(f"{name} string" for name in AWARD_COLUMNS)
_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, status int"

SCHEMAS = {
    "award_records": f"{_AWARD_SCHEMA}, observacao string",
    "award_changes": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"withdrawn boolean, {_AWARD_SCHEMA}"
    ),
    "catalog_responses": f"response_id bigint, dataset_id string, {_RESPONSE_SCHEMA}, body string",
    "datastore_pages": (
        f"response_id bigint, resource_id string, page_offset bigint, {_RESPONSE_SCHEMA}, body string"
    ),
    "file_payloads": (
        f"payload_id bigint, url string, {_RESPONSE_SCHEMA}, "
        "content_type string, encoding string, content binary"
    ),
    "landed_files": "file_id bigint, slug string, written_at timestamp_ntz, content string",
    "endpoint_templates": (
        "endpoint_id bigint, name string, path string, "
        "per_uf boolean, per_municipio boolean, per_rede boolean"
    ),
    "endpoint_responses": f"response_id bigint, path string, {_RESPONSE_SCHEMA}, body string",
    "endpoint_sources": "source_id bigint, name string, list_url string, fallback_path string",
    "federal_states": "uf string, nome string",
    "municipalities": "municipio string, nome string, uf string",
}

PORTAL_TABLES = ("catalog_responses", "datastore_pages", "file_payloads")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` for jobs with expensive per-row work: a table with fewer partitions than cores is
    then repartitioned to use all of them. Tables with enough partitions are not shuffled.

    If the folder contains a `CrawlStore`, portal tables are read from its last finished crawl.
    """
    if table_name in PORTAL_TABLES:
        data_dir = CrawlStore(spark, data_dir).last_finished() or data_dir
    df = conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), table_name
    )
    parallelism = spark.sparkContext.defaultParallelism
    if spread and get_partition_count(df) < parallelism:
        return df.repartition(parallelism)
    return df


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the named input table's schema."""
    return spark.createDataFrame([], SCHEMAS[table_name]).filter(lit(False))


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns to match the named input table's schema."""
    fields = StructType.fromDDL(SCHEMAS[table_name]).fields
    return df.select(
        *(col(field.name).cast(field.dataType.simpleString()) for field in fields)
    )
