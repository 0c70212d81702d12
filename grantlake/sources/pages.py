"""Reassemble each resource's table from its logged, paginated API responses.

Pagination starts at offset 0 and advances by the number of records received, since servers may cap
the page size. It stops at an empty page or on reaching the first total the server reported.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    octet_length,
    posexplode,
    try_add,
    when,
    zeroifnull,
)

from grantlake.functions.json_records import page_to_csv_lines, parse_page_records
from grantlake.functions.json_text import as_integer
from grantlake.operators.chains import find_reachable_positions
from grantlake.operators.joins import salted_lookup
from grantlake.operators.records import cells, layouts
from grantlake.operators.rows import first_per_key, latest_per_key
from grantlake.session import materialize, stash
from grantlake.sources.envelopes import ACCEPTED, parse_envelopes
from grantlake.sources.tables import read_table

PAGE_KEY = ("resource_id", "page_offset")

_PAGE_METADATA_TYPE = pa.struct(
    {"records": pa.int32(), "total": pa.int64(), "names": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class PageScan:
    """The result of following every resource's pagination.

    ``resources`` holds each resource's ``state`` (``complete``, ``missing`` or ``failed``), number
    of ``pages`` read, ``total`` and ``next_offset``. ``pages_read`` holds those pages' summaries.
    """

    resources: DataFrame
    pages_read: DataFrame


def page_extent(result: dict) -> tuple[int, int | None, list[str]]:
    """Return a parsed page's record count, reported total and distinct record keys."""
    records = result.get("records") if isinstance(result.get("records"), list) else []
    column_names = {
        key: None for record in records if isinstance(record, dict) for key in record
    }
    return len(records), as_integer(result.get("total")), list(column_names)


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Extract the page metadata needed for planning, so only the final step rereads the body."""
    sized_pages = pages.withColumn("bytes", octet_length("body"))
    return parse_envelopes(sized_pages, page_extent, _PAGE_METADATA_TYPE).select(
        *PAGE_KEY,
        "response_id",
        "fetched_at",
        (col("verdict") == ACCEPTED).alias("accepted"),
        zeroifnull("result.records").alias("record_count"),
        "result.total",
        "result.names",
        "bytes",
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest response for each resource and page offset."""
    return latest_per_key(pages, PAGE_KEY, "fetched_at", "response_id")


def scan_pages(pages: DataFrame) -> PageScan:
    """Follow all resources' pagination in parallel. Bodies are parsed once and never shuffled."""
    return follow_pages(summarize_pages(pages))


def follow_pages(summaries: DataFrame) -> PageScan:
    """Follow all resources' pagination using the output of `summarize_pages`."""
    offset = col("page_offset")
    total = col("total")
    latest_pages = _with_chained_flag(materialize(get_latest_pages(summaries)))
    first_totals = (
        latest_pages.filter(col("chained") & total.isNotNull())
        .groupBy("resource_id")
        .agg(min_by(total, offset).alias("total"), F.min(offset).alias("told_at"))
    )
    is_past_total = (offset > col("told_at")) & (offset >= total)
    is_visited = col("chained") & ~coalesce(is_past_total, lit(False))
    pages_with_totals = salted_lookup(
        latest_pages.drop("total"), first_totals, ["resource_id"]
    )
    flagged_pages = materialize(pages_with_totals.withColumn("visited", is_visited))
    pages_read = flagged_pages.filter(col("visited") & col("accepted"))
    return PageScan(
        _compute_resource_states(flagged_pages),
        pages_read.select(summaries.drop("total").columns),
    )


def get_page_layouts(scan: PageScan) -> DataFrame:
    """Return the header and sizes that `layouts` computes from each ``resource_id``'s pages."""
    batches = scan.pages_read.withColumnsRenamed(
        {
            "resource_id": "source",
            "page_offset": "position",
            "record_count": "row_count",
        }
    )
    return layouts(batches).withColumnRenamed("source", "resource_id")


def with_records(page_refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each page's parsed ``records`` to the stored ``page_refs``, joined on ``response_id``."""
    return (
        _with_bodies(page_refs, pages)
        .withColumn("records", parse_page_records("body"))
        .drop("body")
    )


def with_lines(page_refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Like `with_records`, but add the records as CSV ``lines`` aligned to the row's ``header``."""
    lines = page_to_csv_lines("body", "header")
    return _with_bodies(page_refs, pages).withColumn("lines", lines).drop("body")


def explode_record_cells(pages: DataFrame) -> DataFrame:
    """Return one row per record and column of every complete resource, with values as strings."""
    scan = scan_pages(pages)
    complete_resources = scan.resources.filter(col("state") == "complete")
    headers = (
        get_page_layouts(scan)
        .join(complete_resources, "resource_id")
        .select("resource_id", "header")
    )
    page_refs = salted_lookup(
        scan.pages_read.select(*PAGE_KEY, "response_id"), headers, ["resource_id"]
    )
    records = with_records(stash(page_refs.dropna()), pages).select(
        *PAGE_KEY, "header", posexplode("records").alias("index", "record")
    )
    named_cells = arrays_zip("header", cells(col("record"), col("header")))
    return records.select(
        "resource_id",
        (col("page_offset") + col("index") + 1).alias("record_no"),
        inline(named_cells).alias("column_name", "cell"),
    )


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resource was fully fetched and, if not, the offset to resume from."""
    return scan_pages(read_table(spark, data_dir, "datastore_pages")).resources


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each complete resource's pages into one table with the union of their columns."""
    return explode_record_cells(read_table(spark, data_dir, "datastore_pages"))


def _with_bodies(page_refs: DataFrame, pages: DataFrame) -> DataFrame:
    bodies = first_per_key(pages, ["response_id"], "page_offset").select(
        "response_id", "body"
    )
    return salted_lookup(page_refs, bodies, ["response_id"])


def _with_chained_flag(summaries: DataFrame) -> DataFrame:
    """Flag as ``chained`` the pages reachable from offset 0, ignoring reported totals."""
    edges = summaries.filter(col("record_count") > 0).select(
        "resource_id",
        col("page_offset").alias("position"),
        try_add("page_offset", "record_count").alias("target"),
    )
    reachable = find_reachable_positions(edges.dropna(), "resource_id").toDF(*PAGE_KEY)
    flagged_pages = summaries.join(
        reachable.withColumn("chained", lit(True)), list(PAGE_KEY), "left"
    )
    is_chained = coalesce("chained", col("page_offset") == 0)
    return materialize(flagged_pages.withColumn("chained", is_chained))


def _compute_resource_states(flagged_pages: DataFrame) -> DataFrame:
    is_read = col("visited") & col("accepted")
    resource_stats = flagged_pages.groupBy("resource_id").agg(
        bool_or(col("visited") & ~col("accepted")).alias("refused"),
        bool_or(is_read & (col("record_count") == 0)).alias("exhausted"),
        count_if(is_read).alias("pages"),
        F.max("total").alias("total"),
        F.sum(when(is_read, col("record_count")).otherwise(0)).alias("next_offset"),
    )
    state = (
        when(col("refused"), "failed")
        .when(col("exhausted") | (col("next_offset") >= col("total")), "complete")
        .otherwise("missing")
    )
    return resource_stats.select(
        "resource_id", state.alias("state"), "pages", "total", "next_offset"
    )
