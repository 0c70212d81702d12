"""Streaming jobs that monitor page coverage and the API error rate of a running extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    try_add,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from grantlake.functions.http import is_error
from grantlake.operators.ordered import max_before, scan_in_order
from grantlake.session import materialize
from grantlake.sinks.upserts import upsert
from grantlake.sources.pages import PAGE_KEY, summarize_pages
from grantlake.streaming import ledger
from grantlake.streaming.runner import for_each_batch, upsert_into

OUTAGE_MIN_REQUESTS = 20
OUTAGE_ERROR_RATE = 0.25


def page_progress(summaries_df: DataFrame) -> DataFrame:
    """Compute how much of each resource its latest pages cover, from `summarize_pages` output.

    In offset order, each page contributes the positions beyond the maximum end offset of the
    preceding pages. The first page that starts beyond that offset marks the first gap.
    """
    latest_page = F.max(
        struct("fetched_at", "response_id", "accepted", "record_count", "total")
    )
    pages_df = (
        summaries_df.groupBy(*PAGE_KEY)
        .agg(count_distinct("response_id").alias("attempts"), latest_page.alias("page"))
        .select(*PAGE_KEY, "attempts", "page.*")
    )
    start = col("page_offset")
    prev_max_end = col("reach")
    end = when(col("record_count") > 0, try_add(start, "record_count"))
    newly_covered = greatest(lit(0), end - greatest(start, prev_max_end))
    expected_start = greatest(lit(0), prev_max_end)
    gap_start = when(end.isNotNull() & (start > expected_start), expected_start)
    return (
        scan_in_order(pages_df, ["resource_id"], ["page_offset"], reach=max_before(end))
        .groupBy("resource_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            count_if("accepted").alias("good_pages"),
            count_if(~col("accepted")).alias("bad_pages"),
            F.sum(newly_covered).alias("covered"),
            coalesce(F.min(gap_start), greatest(lit(0), F.max(end))).alias(
                "first_uncovered"
            ),
            min_by("total", when(isnotnull("total"), start)).alias("total"),
        )
    )


def track_pages(
    pages: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert `page_progress` results, handling out-of-order, retried and duplicate pages.

    Each response body is parsed once and a small summary is appended to a ledger. Only the
    resources present in a batch are reread and recomputed. Replaying a batch is idempotent.
    """
    ledger_path = f"{target}/ledger"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        summaries_df = materialize(batch_df.drop("names", "bytes"))
        ledger.append(summaries_df, ledger_path, "resource_id")
        affected_df = ledger.read_rows_by_key(
            summaries_df.select("resource_id"), ledger_path
        )
        upsert(page_progress(affected_df), target, ["resource_id"])

    return [for_each_batch(summarize_pages(pages), target, process_batch, interval)]


def compute_error_rates(responses: DataFrame) -> DataFrame:
    """Compute error rates over one-hour windows that slide every 15 minutes, and flag outages."""
    request_count = count("*")
    error_count = count_if(is_error(col("status")))
    is_outage = (request_count >= OUTAGE_MIN_REQUESTS) & (
        error_count >= request_count * OUTAGE_ERROR_RATE
    )
    return (
        responses.groupBy(window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            request_count.alias("requests"),
            error_count.alias("errors"),
            (error_count / request_count).alias("error_rate"),
            is_outage.alias("outage"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def watch_errors(
    responses: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert `compute_error_rates` results. At 96 windows a day, the state needs no watermark."""
    return [
        upsert_into(compute_error_rates(responses), target, ["window_start"], interval)
    ]
