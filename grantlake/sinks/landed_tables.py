"""Bronze table storage for landed files, which may number in the millions.

Each load writes one version of a schema relation, which has one row per table. The load's data rows
are stored inside that version, so a single commit updates schemas and data atomically. Each schema
references the load that holds its rows, so a reload never rewrites other tables' files.
"""

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    md5,
    regexp_replace,
    substring,
    when,
)

from grantlake.models import bronze
from grantlake.operators.joins import salted_lookup
from grantlake.sinks.warehouse import Warehouse

# Each source has its own relation, so a full refresh of one does not affect the others.
LANDED_SCHEMAS = "bronze.landed_schemas"
PORTAL_SCHEMAS = "bronze.portal_schemas"
ENDPOINT_SCHEMAS = "bronze.endpoint_schemas"

_TABLE_KEY = ["slug", "load_id"]
_BRONZE_NAME_PATTERN = re.compile(r"bronze`?\s*\.\s*`?(\w+)")


class LandedTables:
    """A warehouse's bronze tables for the files landed from one source."""

    def __init__(self, warehouse: Warehouse, relation: str = LANDED_SCHEMAS):
        self._warehouse = warehouse
        self._relation = relation
        self._spark = warehouse.spark

    def exist(self) -> bool:
        """Return whether any load has been committed."""
        return self._warehouse.exists(self._relation)

    def replace(
        self, schemas: DataFrame, rows: DataFrame, keep_others: bool = False
    ) -> None:
        """Replace all tables, or upsert tables by slug if ``keep_others`` is set."""
        load_id = uuid.uuid4().hex
        schemas, rows = (
            df.withColumn("load_id", lit(load_id)) for df in (schemas, rows)
        )
        if is_partial := keep_others and self.exist():
            retained_schemas = self.schemas().join(
                schemas.select("slug"), "slug", "left_anti"
            )
            schemas = schemas.unionByName(retained_schemas)
        draft = self._warehouse.write_draft(
            self._relation, schemas, load=load_id, partial=is_partial
        )
        rows.write.parquet(f"{draft.location}/rows")
        self._warehouse.commit(self._relation, draft)

    def schemas(self) -> DataFrame:
        """Return one row per ``slug`` with its ``columns`` and ``row_count``."""
        return self._warehouse.read(self._relation)

    def describe(self) -> DataFrame:
        """Return a summary of each column of every stored table."""
        return bronze.summarize_columns(
            self.schemas(), self._loaded_rows(), _TABLE_KEY
        ).drop("load_id")

    def cells(self) -> DataFrame:
        """Return one row per cell of every stored table."""
        rows = salted_lookup(
            self._loaded_rows(),
            self.schemas().select(*_TABLE_KEY, "columns"),
            _TABLE_KEY,
        )
        return bronze.explode_typed_cells(rows.filter(isnotnull("columns")))

    def table(self, slug: str) -> DataFrame:
        """Read one table with its own column names and types."""
        schema = self.schemas().filter(col("slug") == slug).first()
        if schema is None:
            raise LookupError(f"bronze has no table {slug!r}")
        return self._spark.sql(self.view_query(schema))

    def view_query(self, schema: Row) -> str:
        """Build the SQL query for the table described by a row of `schemas`."""
        if not schema.columns:
            raise LookupError(f"the file of {schema.slug!r} has no header")
        # Unicode-escape every character so that a slug cannot break out of the SQL string literal.
        escaped_slug = "".join(f"\\U{ord(char):08x}" for char in schema.slug)
        folder = self._row_folders()[schema.load_id].replace("`", "``")
        select_list = ", ".join(bronze.build_typed_column_exprs(schema.columns))
        return f"SELECT {select_list} FROM parquet.`{folder}` WHERE slug = '{escaped_slug}'"

    def _loaded_rows(self) -> DataFrame:
        """Read the last full load and all later partial loads, including superseded rows."""
        return self._spark.read.parquet(*self._row_folders().values())

    def _row_folders(self) -> dict[str, str]:
        versions = self._warehouse.versions(self._relation).live()
        return {
            version.tags["load"]: f"{version.location}/rows" for version in versions
        }


def resolve_sql_names(warehouse: Warehouse) -> DataFrame | None:
    """Return the schemas of all sources with a ``sql_name`` column, or None if there are none.

    The name is the lowercased slug with non-alphanumeric characters replaced by ``_``. A hash
    suffix is appended if it collides with another relation's name.
    """
    origins = list(
        filter(warehouse.exists, (LANDED_SCHEMAS, PORTAL_SCHEMAS, ENDPOINT_SCHEMAS))
    )
    if not origins:
        return None
    schemas = (
        warehouse.read(origin).withColumn("origin", lit(origin)) for origin in origins
    )
    base_name = regexp_replace(lower("slug"), r"[^a-z0-9]|\A\z", "_")
    name_window = Window.partitionBy(base_name)
    is_exact_match = base_name == col("slug")
    exact_match_count = when(is_exact_match, count_if(is_exact_match).over(name_window))
    is_available = coalesce(exact_match_count, count("*").over(name_window)) == 1
    is_available &= ~concat(lit("bronze."), base_name).isin(warehouse.relations())
    hash_suffix = substring(md5(concat("origin", "slug")), 1, 8)
    sql_name = when(is_available, base_name).otherwise(
        concat_ws("_", base_name, hash_suffix)
    )
    return reduce(DataFrame.unionByName, schemas).withColumn("sql_name", sql_name)


def run_warehouse_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run SQL against a warehouse, exposing each landed table as the view ``bronze.<sql_name>``.

    Only the views referenced by the query are registered.
    """
    warehouse.attach()
    referenced_names = _BRONZE_NAME_PATTERN.findall(query.lower())
    if referenced_names and (schemas := resolve_sql_names(warehouse)) is not None:
        for schema in schemas.filter(col("sql_name").isin(referenced_names)).collect():
            view_name = warehouse.catalog_name(f"bronze.`{schema.sql_name}`")
            view_sql = LandedTables(warehouse, schema.origin).view_query(schema)
            warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {view_sql}")
    return warehouse.spark.sql(query)
