"""Keep landed files up to date across repeated crawls that share one response log.

Each catalog response starts a run for its dataset, which lasts until the next such response. A run
uses only the pages and downloads fetched during its period, so old and new pages never mix.
Outcomes for all runs are resolved together from summaries, and only the latest file per dataset
and slug is rendered.

Each call adds a version with the newly written ``files`` and a manifest (``listing``) of all
current files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from grantlake.operators.joins import salted_lookup
from grantlake.operators.ordered import lead_value, scan_in_order
from grantlake.operators.periods import join_events_to_periods
from grantlake.operators.rows import latest_per_key
from grantlake.plans.extract import read_portal, render_outputs, resolve_outcomes
from grantlake.session import materialize, run_concurrently, stash
from grantlake.sinks import landing
from grantlake.sinks.versions import VersionedFolder
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources import catalogs
from grantlake.sources.downloads import summarize_downloads
from grantlake.sources.pages import PageScan, follow_pages, summarize_pages

RECRAWL_LANDING = "landing.recrawled"

_FILE_KEY = ["dataset_id", "slug"]
_PARTITION_COLUMNS = ("dataset", "slug")
_RUN_TYPE = "struct<fetched_at: timestamp_ntz, response_id: bigint>"
_MANIFEST_SCHEMA = (
    f"dataset_id string, slug string, run {_RUN_TYPE}, outcome string, row_count bigint, "
    f"path string, last_run {_RUN_TYPE}"
)


def land_runs(
    catalog_responses: DataFrame, pages: DataFrame, payloads: DataFrame, path: str
) -> None:
    """Upsert the files at ``path``, replacing a file only if a newer run extracted it."""
    spark = pages.sparkSession
    runs = _build_runs(catalog_responses)
    scan, run_outputs = _plan_run_outputs(runs, catalog_responses, pages, payloads)
    manifest = _read_manifest(spark, path)
    updates = materialize(
        latest_per_key(run_outputs, _FILE_KEY, "run")
        .join(
            manifest.select(*_FILE_KEY, col("run").alias("stored_run")),
            _FILE_KEY,
            "left",
        )
        .filter(isnull("stored_run") | (col("run") > col("stored_run")))
    )

    folder = VersionedFolder(spark, path)
    draft = folder.draft(StructType.fromDDL(_MANIFEST_SCHEMA), partial=True)
    location = f"{draft.location}/files"
    landing.write_outputs(
        render_outputs(updates, scan, pages, payloads), location, _PARTITION_COLUMNS
    )

    unchanged_files = manifest.drop("last_run").join(updates, _FILE_KEY, "left_anti")
    new_path = concat_ws("/", lit(location), landing.output_path(_PARTITION_COLUMNS))
    new_files = updates.withColumn("dataset", col("dataset_id")).withColumn(
        "path", new_path
    )
    known_runs = runs.select("dataset_id", "run").union(
        manifest.select("dataset_id", "last_run")
    )
    last_runs = known_runs.groupBy("dataset_id").agg(F.max("run").alias("last_run"))
    files = materialize(
        unchanged_files.union(new_files.select(unchanged_files.columns))
    )
    salted_lookup(files, last_runs, ["dataset_id"]).write.parquet(
        f"{draft.location}/listing"
    )
    folder.commit(draft)


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """List the current files with the run that wrote each, its ``path`` and a ``stale`` flag."""
    is_stale = (col("run") != col("last_run")).alias("stale")
    manifest = _read_manifest(spark, path)
    return manifest.select(
        *_FILE_KEY, "run.response_id", "outcome", "row_count", is_stale, "path"
    )


def portal_recrawl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land each resource from the latest crawl that extracted it, and flag stale files."""
    path = (warehouse or Warehouse.scratch(spark)).path(RECRAWL_LANDING)
    land_runs(*read_portal(spark, data_dir), path)
    return landed_files(spark, path).drop("path")


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    folder = VersionedFolder(spark, path)
    if not folder.exists():
        return spark.createDataFrame([], _MANIFEST_SCHEMA).filter(lit(False))
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder.current().location}/listing"
    )


def _build_runs(catalog_responses: DataFrame) -> DataFrame:
    """Return each run's ``dataset_id``, its sort key ``run``, and its period."""
    order_columns = ["fetched_at", "response_id"]
    run_starts = catalog_responses.select("dataset_id", *order_columns)
    ordered = scan_in_order(
        run_starts, ["dataset_id"], order_columns, end=lead_value(col("fetched_at"))
    )
    max_timestamp = lit("+99999-12-31").cast("timestamp_ntz")
    return stash(
        ordered.select(
            "dataset_id",
            struct(*order_columns).alias("run"),
            col("response_id").alias("period"),
            col("fetched_at").alias("start"),
            coalesce("end", max_timestamp).alias("end"),
        )
    )


def _plan_run_outputs(
    runs: DataFrame, catalog_responses: DataFrame, pages: DataFrame, payloads: DataFrame
) -> tuple[PageScan, DataFrame]:
    """Plan the extraction of each run as a separate dataset, with run-scoped resource keys."""
    listings = catalogs.parse_listings(catalog_responses).withColumn(
        "dataset_id", col("response_id")
    )
    resources = catalogs.resources(listings).withColumn("period", col("dataset_id"))
    resources = stash(resources.join(runs.select("period", "start", "end"), "period"))

    def scan_run_pages() -> PageScan:
        datastore_resources = resources.filter(col("active") & isnotnull("resource_id"))
        return follow_pages(
            _join_summaries_to_runs(
                datastore_resources,
                summarize_pages(pages),
                "resource_id",
                "response_id",
            )
        )

    def get_run_downloads() -> DataFrame:
        file_resources = resources.filter(col("url") != "")
        return _join_summaries_to_runs(
            file_resources,
            summarize_downloads(payloads),
            "url",
            "payload_id",
            last_only=True,
        )

    scan, downloads = run_concurrently(
        pages.sparkSession, [scan_run_pages, get_run_downloads]
    )
    scoped_resources = resources.withColumns(
        {key: _run_scoped_key(key) for key in ("resource_id", "url")}
    )
    outputs = resolve_outcomes(scoped_resources, scan, downloads).filter("written")
    return scan, outputs.withColumnRenamed("dataset_id", "period").join(runs, "period")


def _join_summaries_to_runs(
    resources: DataFrame,
    summaries: DataFrame,
    key: str,
    id_column: str,
    last_only: bool = False,
) -> DataFrame:
    """Join each summary to every run whose period contains it, and scope ``key`` to that run."""
    periods = resources.select(col(key).alias("key"), "period", "start", "end")
    deduplicated = summaries.dropDuplicates([id_column]).withColumn(
        "time", col("fetched_at")
    )
    events = deduplicated.withColumnsRenamed({key: "key", id_column: "event"})
    matched_events = join_events_to_periods(periods, events, last_only)
    run_summaries = matched_events.withColumnsRenamed({"key": key, "event": id_column})
    return run_summaries.withColumn(key, _run_scoped_key(key)).drop("period")


def _run_scoped_key(key: str) -> Column:
    return when(col(key) == "", "").otherwise(concat("period", lit("/"), key))
