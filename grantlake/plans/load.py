"""Load landed CSV files with arbitrary schemas into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from grantlake.models import bronze
from grantlake.operators.rows import first_per_key
from grantlake.plans.extract import PORTAL_LANDING, read_extracted_parts, portal_extract
from grantlake.session import materialize, stash
from grantlake.sinks.landed_tables import PORTAL_SCHEMAS, LandedTables
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.landed import FILE_ORDER, get_latest_files, with_row_offsets
from grantlake.sources.tables import read_table


def full_refresh(tables: LandedTables, files: DataFrame) -> None:
    """Recreate every slug's table from its latest file, re-inferring the schema."""
    chunks = _materialize_chunks(
        get_latest_files(files).select("slug", "file_id", "content")
    )
    schemas = stash(
        _infer_schemas(bronze.merge_chunk_profiles(chunks, "slug", "file_id"))
    )
    rows = bronze.convert_rows(chunks, schemas.withColumn("rows_before", lit(0)))
    tables.replace(schemas, rows)


def full_refresh_from_parts(tables: LandedTables, parts: DataFrame) -> None:
    """Like `full_refresh`, but concatenate each slug's files into one table in ``part`` order."""
    chunks = _materialize_chunks(parts.select("slug", "part", "file_id", "content"))
    profiles = bronze.merge_chunk_profiles(chunks, "slug").withColumn(
        "file_id", lit(None).cast("bigint")
    )
    schemas = stash(_infer_schemas(profiles))
    row_counts = chunks.groupBy("slug", "part", "file_id").agg(
        F.sum("row_count").alias("row_count")
    )
    loads = with_row_offsets(row_counts, "slug").join(
        schemas.select("slug", "columns"), "slug"
    )
    # Mark every part as the table's creator, so that all parts map their columns by position.
    rows = bronze.convert_rows(
        chunks, stash(loads.withColumn("created_by", col("file_id")))
    )
    tables.replace(schemas, rows)


def reload(tables: LandedTables, files: DataFrame) -> DataFrame:
    """Overwrite tables from new files, preserving their schemas, and return each file's outcome.

    A slug that is not in bronze yet gets its schema from its first file. A table is unchanged if
    none of its new files is compatible. Only the latest compatible file per slug is converted and
    written.
    """
    chunks = _materialize_chunks(files)
    profiles = materialize(bronze.merge_chunk_profiles(chunks, "slug", *FILE_ORDER))
    schemas = _infer_schemas(first_per_key(profiles, ["slug"], *FILE_ORDER))
    if tables.exist():
        existing_schemas = tables.schemas().select(schemas.columns)
        schemas = existing_schemas.union(
            schemas.join(existing_schemas, "slug", "left_anti")
        )
    schemas = materialize(schemas)

    outcomes = materialize(bronze.validate_reloads(profiles, schemas))
    latest_valid_files = get_latest_files(
        outcomes.filter(bronze.is_loaded(col("outcome")))
    ).select("slug", "file_id", col("file_rows").alias("row_count"))
    reloaded_schemas = stash(
        schemas.drop("file_id", "row_count").join(latest_valid_files, "slug")
    )
    rows = bronze.convert_rows(
        chunks, reloaded_schemas.withColumn("rows_before", lit(0))
    )
    tables.replace(reloaded_schemas, rows, keep_others=True)
    return outcomes.select("file_id", "slug", "outcome", "file_rows", "table_rows")


def bronze_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully refresh bronze from the landed files, and describe the resulting columns."""
    tables = LandedTables(warehouse or Warehouse.scratch(spark))
    full_refresh(tables, read_table(spark, data_dir, "landed_files"))
    return tables.describe()


def bronze_seed_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed files as typed, SQL-queryable bronze tables, and return all cells."""
    tables = LandedTables(warehouse or Warehouse.scratch(spark))
    full_refresh(tables, read_table(spark, data_dir, "landed_files"))
    return tables.cells()


def bronze_reload(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload bronze using its existing schemas, rejecting incompatible files."""
    tables = LandedTables(warehouse or Warehouse.scratch(spark))
    return reload(tables, read_table(spark, data_dir, "landed_files"))


def portal_bronze_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract the portal, and load every resource of its complete datasets into bronze."""
    warehouse = warehouse or Warehouse.scratch(spark)
    portal_extract(spark, data_dir, warehouse)
    tables = LandedTables(warehouse, PORTAL_SCHEMAS)
    full_refresh_from_parts(
        tables, read_extracted_parts(spark, warehouse.path(PORTAL_LANDING))
    )
    return tables.describe()


def _materialize_chunks(files: DataFrame) -> DataFrame:
    """Parse files once, so that inference reads only chunk type masks and conversion only rows."""
    return stash(bronze.profile_chunks(files), bulky=True)


def _infer_schemas(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "slug",
        col("file_id").alias("created_by"),
        bronze.infer_columns().alias("columns"),
        "file_id",
        "row_count",
    )
