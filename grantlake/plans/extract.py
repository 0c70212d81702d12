"""Extract every tabular resource of a portal into the landing zone as untyped CSV.

Each extraction is one version of the landing folder::

    files/status=<complete|partial>/slug=<slug>/dataset=<dataset id>/part-*
    outcomes/            the extraction outcome of each resource
    rejected_catalogs/   datasets whose latest catalog response was not accepted

Datasets with a failed resource are written to the ``partial`` partition, so that a load can select
the complete datasets by path alone.

A single pass reduces every page and download to a small summary. Routes, outcomes, headers and
parts are all derived from these summaries. Only the bodies needed for the output are then read,
rendered and written.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
)

from grantlake.operators.joins import salted_lookup, salted_lookup_all
from grantlake.session import materialize, run_concurrently, stash
from grantlake.sinks import landing
from grantlake.sinks.versions import VersionedFolder
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources import catalogs
from grantlake.sources.downloads import render_download_lines, summarize_downloads
from grantlake.sources.envelopes import ACCEPTED
from grantlake.sources.pages import (
    PAGE_KEY,
    PageScan,
    get_page_layouts,
    scan_pages,
    with_lines,
)
from grantlake.sources.payloads import get_latest_payloads
from grantlake.sources.tables import PORTAL_TABLES, read_table

PORTAL_LANDING = "landing.portal"
OUTCOME_COLUMNS = (
    "dataset_id",
    "resource_no",
    "slug",
    "outcome",
    "row_count",
    "written",
)


def read_portal(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read a portal's recorded catalogs, pages and downloads."""
    return [read_table(spark, data_dir, name) for name in PORTAL_TABLES]


def resolve_outcomes(
    resources: DataFrame, scan: PageScan, downloads: DataFrame
) -> DataFrame:
    """Determine the ``route`` and ``outcome`` of each stored resource.

    ``downloads`` has one `summarize_downloads` row per URL. Only an empty datastore falls back to
    the file. Incomplete pagination is marked ``failed``, since the file may be older than the
    records. A failure aborts the dataset's later resources, and the last extracted file per dataset
    and slug is flagged ``written``.
    """
    has_datastore = col("active") & isnotnull("resource_id")
    route = (
        when(~col("tabular"), "ignored")
        .when(has_datastore & ~col("state").eqNullSafe("complete"), "failed")
        .when(has_datastore & (col("next_offset") > 0), "datastore")
        .when(col("url") == "", "skipped")
        .otherwise("file")
    )
    lookups = [(scan.resources, ["resource_id"]), (downloads, ["url"])]
    from_pages = col("route") == "datastore"
    from_file = col("route") == "file"
    routed = salted_lookup_all(catalogs.with_slugs(resources), lookups).withColumn(
        "route", route
    )
    return _with_outcomes(
        routed.select(
            "dataset_id",
            "resource_no",
            "slug",
            "route",
            when(from_pages, col("resource_id"))
            .when(from_file, col("url"))
            .alias("source"),
            when(from_pages, col("next_offset")).alias("paged_records"),
            "file_records",
            "payload_id",
        )
    )


def plan_extraction(
    catalog_responses: DataFrame, pages: DataFrame, payloads: DataFrame
) -> tuple[DataFrame, PageScan, DataFrame]:
    """Return the latest listings, the page scan and the materialized `resolve_outcomes` result."""
    summary_tasks = [
        lambda: materialize(catalogs.get_latest_listings(catalog_responses)),
        lambda: scan_pages(pages),
        lambda: materialize(get_latest_payloads(summarize_downloads(payloads))),
    ]
    listings, scan, downloads = run_concurrently(pages.sparkSession, summary_tasks)
    return (
        listings,
        scan,
        materialize(resolve_outcomes(catalogs.resources(listings), scan, downloads)),
    )


def render_outputs(
    outcomes: DataFrame,
    scan: PageScan,
    pages: DataFrame,
    payloads: DataFrame,
    part_bytes: int = landing.PART_BYTES,
) -> DataFrame:
    """Render stored outcomes as CSV fragments, keyed by ``status``, ``slug`` and ``dataset``."""
    output_key = struct("status", "slug", col("dataset_id").alias("dataset")).alias(
        "output"
    )

    def render_pages() -> DataFrame:
        datastore_outcomes = outcomes.filter(col("route") == "datastore")
        outputs = datastore_outcomes.select(
            output_key, col("source").alias("resource_id")
        )
        return with_lines(_assign_pages_to_parts(outputs, scan, part_bytes), pages)

    def render_files() -> DataFrame:
        outputs = outcomes.filter(col("route") == "file").select(
            output_key, "payload_id"
        )
        lines = render_download_lines(
            salted_lookup(outputs, payloads, ["payload_id"]), "output"
        )
        return lines.withColumns({"parts": lit(1), "part": lit(0), "position": lit(0)})

    rendered_dfs = run_concurrently(pages.sparkSession, [render_pages, render_files])
    return reduce(
        DataFrame.union,
        (df.select("output.*", *landing.PIECE_COLUMNS) for df in rendered_dfs),
    )


def extract(
    catalog_responses: DataFrame,
    pages: DataFrame,
    payloads: DataFrame,
    path: str,
    part_bytes: int = landing.PART_BYTES,
) -> DataFrame:
    """Replace the extraction at ``path`` and return each resource's outcome."""
    listings, scan, outcomes = plan_extraction(catalog_responses, pages, payloads)
    report = outcomes.select(*OUTCOME_COLUMNS)
    rejected = listings.filter(col("verdict") != ACCEPTED).drop("resources")
    folder = VersionedFolder(pages.sparkSession, path)
    draft = folder.draft(report.schema)

    def write_files() -> None:
        fragments = render_outputs(
            outcomes.filter("written"), scan, pages, payloads, part_bytes
        )
        landing.write_outputs(
            fragments, f"{draft.location}/files", ["status", "slug", "dataset"]
        )

    write_tasks = [
        write_files,
        lambda: report.write.parquet(f"{draft.location}/outcomes"),
        lambda: rejected.write.parquet(f"{draft.location}/rejected_catalogs"),
    ]
    list(run_concurrently(pages.sparkSession, write_tasks))
    folder.commit(draft)
    return report


def read_extracted_files(spark: SparkSession, path: str, slug: str) -> DataFrame:
    """Read the ``content`` of one slug's files from all fully extracted datasets."""
    location = VersionedFolder(spark, path).current().location
    return landing.read_parts(
        spark, f"{location}/files", under=f"status=complete/slug={slug}"
    )


def read_extracted_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read all complete datasets as landed files, with ``slug`` set to ``<dataset>/<resource>``."""
    location = VersionedFolder(spark, path).current().location
    parts = landing.read_parts(
        spark, f"{location}/files", levels=2, under="status=complete"
    )
    return parts.withColumn(
        "slug", regexp_replace("output", "slug=(.*)/dataset=(.*)", "$2/$1")
    )


def read_rejected_catalogs(spark: SparkSession, path: str) -> DataFrame:
    """Read the current extraction's rejected catalog responses, with the ``verdict`` for each."""
    location = VersionedFolder(spark, path).current().location
    return spark.read.parquet(f"{location}/rejected_catalogs")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an extraction and return each resource's route, source and outcome."""
    *_, outcomes = plan_extraction(*read_portal(spark, data_dir))
    return outcomes.select(*OUTCOME_COLUMNS, "route", "source")


def portal_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all tabular resources to the landing zone as CSV, and return the outcome of each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return extract(*read_portal(spark, data_dir), warehouse.path(PORTAL_LANDING))


def _with_outcomes(routed: DataFrame) -> DataFrame:
    route = col("route")
    resource_no = col("resource_no")
    is_failed = (route == "failed") | ((route == "file") & isnull("file_records"))
    # A dataset's resources all come from one response, which bounds the window partition size.
    first_failure = F.min(when(is_failed, resource_no)).over(
        Window.partitionBy("dataset_id")
    )
    outcome = (
        when(resource_no > first_failure, "aborted")
        .when(is_failed, "failed")
        .otherwise(route)
    )
    status = when(first_failure.isNull(), "complete").otherwise("partial")

    is_extracted = col("outcome").isin("datastore", "file")
    last_extracted = F.max(when(is_extracted, resource_no)).over(
        Window.partitionBy("dataset_id", "slug")
    )
    return (
        routed.withColumns({"outcome": outcome, "status": status})
        .withColumn(
            "row_count", when(is_extracted, coalesce("paged_records", "file_records"))
        )
        .withColumn("written", resource_no.eqNullSafe(last_extracted))
    )


def _assign_pages_to_parts(
    outputs: DataFrame, scan: PageScan, part_bytes: int
) -> DataFrame:
    """Join each output to its resource's pages, split into parts by contiguous offset range."""
    num_parts = landing.part_count(col("source_bytes"), part_bytes).alias("parts")
    layouts = materialize(
        get_page_layouts(scan).select("resource_id", "header", "source_rows", num_parts)
    )
    non_empty_pages = scan.pages_read.filter(col("record_count") > 0).select(
        *PAGE_KEY, "response_id"
    )
    assigned_pages = salted_lookup(
        non_empty_pages, layouts.drop("header"), ["resource_id"]
    ).select(
        "resource_id",
        floor(col("page_offset") / col("source_rows") * col("parts")).alias("part"),
        col("page_offset").alias("position"),
        "response_id",
    )
    # Include the part in the join key to avoid skew from resources with very many pages.
    part_index = explode(sequence(lit(0), col("parts") - 1))
    output_parts = salted_lookup(outputs, layouts, ["resource_id"]).withColumn(
        "part", part_index
    )
    return stash(output_parts.join(assigned_pages, ["resource_id", "part"]))
