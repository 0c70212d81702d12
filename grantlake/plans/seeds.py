"""Export a portal's resources for downstream tools, as CSV at stable paths::

    <target>/current/dataset=<dataset id>/slug=<slug>.csv/part-*

Sorting the part files by name gives the source order. Each export is written to a staging folder
and then swapped in with two renames. The previous export is kept as a ``version-*`` folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    size,
    substring_index,
    transform,
)

from grantlake.plans.extract import plan_extraction, read_portal, render_outputs
from grantlake.session import stash
from grantlake.sinks import landing
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources import landed
from grantlake.storage import Folder

SEED_FOLDER = "landing.seeds"
SEED_PATHS = "bronze.seed_paths"

_CURRENT = "current"
_PARTITION_COLUMNS = ("dataset", "slug")
_SUFFIX = ".csv"


def deliver_seeds(
    catalog_responses: DataFrame,
    pages: DataFrame,
    payloads: DataFrame,
    target: str,
    part_bytes: int = landing.PART_BYTES,
) -> DataFrame:
    """Replace the export at ``target``, and return a manifest of each dataset and slug's ``path``."""
    _, scan, outcomes = plan_extraction(catalog_responses, pages, payloads)
    outputs = outcomes.filter("written")
    folder = Folder(pages.sparkSession, target)
    staging_dir = f"version-{uuid.uuid4().hex[:12]}"
    fragments = render_outputs(outputs, scan, pages, payloads, part_bytes)
    landing.write_outputs(
        fragments, f"{folder.path}/{staging_dir}", _PARTITION_COLUMNS, _SUFFIX
    )
    if folder.exists(_CURRENT):
        folder.rename(_CURRENT, f"{staging_dir}-predecessor")
    folder.rename(staging_dir, _CURRENT)

    relative_path = landing.output_path(_PARTITION_COLUMNS, _SUFFIX)
    path = concat(lit(f"{folder.path}/{_CURRENT}/"), relative_path).alias("path")
    return outputs.withColumn("dataset", col("dataset_id")).select(
        "dataset_id", "slug", "row_count", path
    )


def read_delivered_cells(manifest: DataFrame, target: str) -> DataFrame:
    """Read every non-empty cell of the files in a `deliver_seeds` manifest, with its ``row_no``."""
    files = landing.read_parts(
        manifest.sparkSession, f"{target}/{_CURRENT}", len(_PARTITION_COLUMNS)
    )
    parts = landed.with_header(files)
    row_counts = parts.select(
        "output", "part", size(landed.valid_records()).alias("row_count")
    )
    outputs = manifest.select(
        "dataset_id",
        "slug",
        substring_index("path", "/", -len(_PARTITION_COLUMNS)).alias("output"),
    )
    row_offsets = stash(
        landed.with_row_offsets(row_counts, "output").join(outputs, "output")
    )

    column_indices = transform("header", lambda _, index: index)
    parts_with_offsets = landing.join_parts(parts, row_offsets, ["output", "part"])
    rows = landed.project_rows(
        parts_with_offsets, column_indices, *row_offsets.columns, "header"
    )
    return rows.select(
        "dataset_id",
        "slug",
        (col("rows_before") + col("row_no")).alias("row_no"),
        inline(arrays_zip("header", "cells")).alias("column_name", "cell"),
    ).filter(col("cell") != "")


def portal_seed_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export every extracted resource as CSV at a stable path, and return the non-empty cells."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.path(SEED_FOLDER)
    manifest = warehouse.publish(
        SEED_PATHS, deliver_seeds(*read_portal(spark, data_dir), target)
    )
    return read_delivered_cells(manifest, target)
