"""Parse dataset catalogs into resource listings and derive each resource's landing file name."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, posexplode

from grantlake.functions.json_text import as_text
from grantlake.functions.text import FALLBACK_NAME, slugify
from grantlake.operators.rows import latest_per_key
from grantlake.sources.envelopes import parse_envelopes
from grantlake.sources.tables import read_table

TEXT_FIELDS = ("id", "name", "url", "format", "encoding")
ACTIVE_FIELD = "datastore_active"

# A resource whose slug contains this marker holds dataset metadata rather than data rows.
METADATA_MARKER = "datapackage"


def parse_listings(responses: DataFrame) -> DataFrame:
    """Add each catalog response's ``verdict`` and, if accepted, its array of ``resources``.

    A resource's text fields are null unless they are non-empty JSON strings.
    """
    entry_type = pa.struct(
        {**dict.fromkeys(TEXT_FIELDS, pa.string()), ACTIVE_FIELD: pa.bool_()}
    )
    parsed = parse_envelopes(responses, _parse_entries, pa.list_(entry_type))
    return parsed.withColumnRenamed("result", "resources")


def get_latest_listings(responses: DataFrame) -> DataFrame:
    """Parse each dataset's latest response, without falling back to an older one if it failed."""
    return parse_listings(
        latest_per_key(responses, ["dataset_id"], "fetched_at", "response_id")
    )


def resources(listings: DataFrame) -> DataFrame:
    """Return one row per listed resource, numbered from 1, with defaults for missing fields."""
    return listings.select(
        "dataset_id", posexplode("resources").alias("index", "entry")
    ).select(
        "dataset_id",
        (col("index") + 1).alias("resource_no"),
        col("entry.id").alias("resource_id"),
        coalesce("entry.name", "entry.id", lit(FALLBACK_NAME)).alias("name"),
        coalesce("entry.url", lit("")).alias("url"),
        coalesce(lower("entry.format"), lit("")).alias("file_format"),
        coalesce("entry.encoding", lit("utf-8")).alias("encoding"),
        col("entry")[ACTIVE_FIELD].alias("active"),
    )


def with_slugs(listed_resources: DataFrame) -> DataFrame:
    """Add each resource's ``slug`` (its file name) and a ``tabular`` flag."""
    slugged = listed_resources.withColumn("slug", slugify("name"))
    return slugged.withColumn("tabular", ~col("slug").contains(METADATA_MARKER))


def flag_slug_collisions(listed_resources: DataFrame) -> DataFrame:
    """Flag a resource as ``shadowed`` if a later one in the same dataset has the same slug."""
    # All of a dataset's resources come from one response, which bounds the window size.
    last_resource_no = F.max("resource_no").over(
        Window.partitionBy("dataset_id", "slug")
    )
    shadowed = (col("resource_no") < last_resource_no).alias("shadowed")
    slugged = with_slugs(listed_resources)
    return slugged.select("dataset_id", "resource_no", "slug", "tabular", shadowed)


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resources in each dataset's latest catalog response."""
    return resources(
        get_latest_listings(read_table(spark, data_dir, "catalog_responses"))
    )


def resource_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's file name and whether it would be skipped or overwritten."""
    return flag_slug_collisions(catalog_resources(spark, data_dir))


def _parse_entries(result: dict) -> list[tuple] | None:
    def parse_entry(resource) -> tuple:
        fields = resource if isinstance(resource, dict) else {}
        text_values = (as_text(fields.get(name)) or None for name in TEXT_FIELDS)
        return *text_values, fields.get(ACTIVE_FIELD) is True

    entries = result.get("resources")
    return list(map(parse_entry, entries)) if isinstance(entries, list) else None
