"""End-to-end refresh, from a portal's recorded responses to the gold star schema."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.models.bronze import read_award_rows
from grantlake.plans.build import (
    BRONZE,
    build,
    is_published_by_run,
    load_bronze,
    measure_relations,
)
from grantlake.plans.extract import PORTAL_LANDING, read_extracted_files, portal_extract
from grantlake.sinks.warehouse import Warehouse

# The file name under which portals publish the scholarship awards.
AWARDS_SLUG = "bolsas-de-cotas-concedidas"


def medallion_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Extract all datasets, load their awards, build every layer, and return the row counts.

    Awards are loaded only from datasets with no failed resources, and from files that have all
    award columns. See `build` for ``strict`` and ``run_id``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not is_published_by_run(warehouse, BRONZE, run_id):
        portal_extract(spark, data_dir, warehouse)
        files = read_extracted_files(spark, warehouse.path(PORTAL_LANDING), AWARDS_SLUG)
        load_bronze(warehouse, read_award_rows(files), run_id)
    build(warehouse, strict=strict, run_id=run_id)
    return measure_relations(warehouse).select("relation", "row_count")
