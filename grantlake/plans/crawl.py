"""Crawl live portals into a data folder that all other jobs can read.

Every response, successful or not, is appended to the folder's tables, and pending work is always
derived from them. An interrupted crawl is therefore resumed by rerunning it, and successful
requests are never repeated within a crawl. `crawl_portal` starts a new crawl once one has finished.
"""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    url_encode,
    when,
    zeroifnull,
)

from grantlake.functions import charsets
from grantlake.operators.joins import salted_semi_join, salted_anti_join
from grantlake.operators.ranks import expand_numbered
from grantlake.session import LARGE_ROW_PARQUET_OPTIONS, materialize, stash
from grantlake.sources import catalogs
from grantlake.sources.crawls import CrawlStore
from grantlake.sources.endpoints import parse_latest_responses
from grantlake.sources.envelopes import ACCEPTED
from grantlake.sources.pages import follow_pages, get_latest_pages, summarize_pages
from grantlake.sources.payloads import classify_payloads, get_latest_payloads
from grantlake.sources.tables import conform_to_schema, empty_table, table_path
from grantlake.sources.web import API_TIMEOUT_SECONDS, FILE_TIMEOUT_SECONDS, Client
from grantlake.storage import Folder

# monotonically_increasing_id() reserves this many bits for the row number within a partition.
_ID_BITS_PER_TASK = 33

# Cap task growth, since a task's pages are written together. The next task resumes where it ended.
_MAX_PAGES_PER_TASK = 256


@dataclass(frozen=True)
class Crawler:
    """Fetches the data that is missing from the tables in ``data_dir``.

    Responses are written in batches, initially of about ``tasks_per_save`` tasks per connection.
    Each write is a Spark job, so later batches grow to half the amount already written, capped at
    about ``seconds_per_save`` of work. This limits how much an interruption can lose.

    A task is a single request or, while a resource's total is unknown, up to ``pages_per_task``
    pages or half the resource's pages fetched so far, whichever is larger. If ``all_files`` is
    false, a file is downloaded only when its datastore is empty.
    """

    spark: SparkSession
    data_dir: str
    client: Client = field(default_factory=Client)
    all_files: bool = True
    pages_per_task: int = 8
    tasks_per_save: int = 6
    seconds_per_save: float = 30.0

    def crawl_catalogs(self, datasets: DataFrame, api_url: str) -> DataFrame:
        """Query a CKAN API for each ``dataset_id`` with no accepted listing; return all responses."""
        listings = catalogs.get_latest_listings(self._logged("catalog_responses"))
        pending = datasets.join(
            listings.filter(col("verdict") == ACCEPTED), "dataset_id", "left_anti"
        )
        url = concat(lit(f"{api_url}/package_show?id="), url_encode("dataset_id"))
        tasks = pending.select("dataset_id", url.alias("url")).distinct()
        self._fetch("catalog_responses", tasks, self._by_url(API_TIMEOUT_SECONDS))
        return self._logged("catalog_responses")

    def crawl_resources(self, catalog_responses: DataFrame, api_url: str) -> DataFrame:
        """Fetch the pages and files of all listed tabular resources, and return their status."""
        all_resources = catalogs.resources(
            catalogs.get_latest_listings(catalog_responses)
        )
        resources = materialize(catalogs.with_slugs(all_resources).filter("tabular"))
        progress = self.crawl_pages(resources, api_url)
        if not self.all_files:
            datastore_progress = progress.filter(
                (col("state") != "complete") | (col("next_offset") > 0)
            )
            datastore_keys = datastore_progress.select(
                "resource_id", lit(True).alias("active")
            )
            resources = salted_anti_join(resources, datastore_keys)
        page_report = progress.select(
            lit("pages").alias("kind"),
            col("resource_id").alias("source"),
            "state",
            col("next_offset").alias("records"),
        )
        file_report = self.crawl_files(resources).select(
            lit("file").alias("kind"),
            col("url").alias("source"),
            when(col("usable"), "complete").otherwise("failed").alias("state"),
            "size_bytes",
        )
        return page_report.unionByName(file_report, allowMissingColumns=True)

    def crawl_pages(self, resources: DataFrame, api_url: str) -> DataFrame:
        """Fetch pages until every active resource is complete or has failed in this crawl."""
        active_ids = (
            resources.filter("active").select("resource_id").dropna().distinct()
        )
        latest_pages = materialize(
            get_latest_pages(summarize_pages(self._logged("datastore_pages")))
        )
        progress = _get_page_progress(active_ids, latest_pages)
        # Retry earlier failures once; new failures are not retried until the next run.
        pending = progress.filter(col("state") != "complete")
        finished_dfs = [progress.filter(col("state") == "complete")]
        while not pending.isEmpty():
            fetch_fn = partial(self.client.fetch_pages, api_url=api_url)
            new_pages = self._fetch(
                "datastore_pages", self._page_ranges(pending, latest_pages), fetch_fn
            )
            pending_ids = pending.select("resource_id")
            summaries = salted_semi_join(latest_pages, pending_ids).union(
                summarize_pages(new_pages)
            )
            latest_pages = stash(get_latest_pages(summaries))
            progress = _get_page_progress(pending_ids, latest_pages)
            pending = progress.filter(col("state") == "missing")
            finished_dfs.append(progress.filter(col("state") != "missing"))
        return stash(reduce(DataFrame.union, finished_dfs))

    def crawl_files(self, resources: DataFrame) -> DataFrame:
        """Download each listed URL that has no usable download yet; return the latest per URL."""
        urls = resources.filter(col("url") != "").groupBy("url")
        urls = urls.agg(F.min("encoding").alias("encoding"))
        pending = urls.join(self._downloads().filter("usable"), "url", "left_anti")
        self._fetch("file_payloads", pending, self._by_url(FILE_TIMEOUT_SECONDS))
        return self._downloads().join(urls, "url", "left_semi")

    def crawl_endpoints(self, requests: DataFrame, base_url: str) -> DataFrame:
        """Request each ``path`` of a statistics API that has no valid response yet."""
        valid_responses = parse_latest_responses(
            self._logged("endpoint_responses")
        ).filter(isnotnull("records"))
        pending = requests.select("path").subtract(valid_responses.select("path"))
        tasks = pending.withColumn("url", concat(lit(f"{base_url}/"), "path"))
        self._fetch("endpoint_responses", tasks, self._by_url(API_TIMEOUT_SECONDS))
        return self._logged("endpoint_responses")

    def crawl_sources(self, sources: DataFrame) -> DataFrame:
        """Download the ``list_url`` of each configured endpoint using `crawl_files`."""
        return self.crawl_files(
            sources.select("list_url", lit("utf-8")).toDF("url", "encoding")
        )

    def _page_ranges(self, pending: DataFrame, latest_pages: DataFrame) -> DataFrame:
        """Split each resource's remaining offsets by its average page size, skipping fetched pages.

        A resource with an unknown total can't be split, so it gets a single task that resumes from
        its next offset.
        """
        offset = col("next_offset")
        total = col("total")
        page_size = ceil(try_divide(offset, col("pages")))
        num_ranges = coalesce(ceil((total - offset) / page_size), lit(1))
        start = offset + zeroifnull((col("range_no") - 1) * page_size)
        adaptive_limit = least(floor(col("pages") / 2), lit(_MAX_PAGES_PER_TASK))
        ranges = expand_numbered(pending, lit(0), num_ranges, "range_no").select(
            "resource_id",
            start.alias("start"),
            when(total.isNotNull(), least(start + page_size, total)).alias("stop"),
            greatest(lit(self.pages_per_task), adaptive_limit).alias("max_pages"),
        )
        fetched_pages = latest_pages.filter("accepted").withColumnRenamed(
            "page_offset", "start"
        )
        return ranges.join(fetched_pages, ["resource_id", "start"], "left_anti")

    def _downloads(self) -> DataFrame:
        return get_latest_payloads(
            classify_payloads(self._logged("file_payloads")).drop("content")
        )

    def _by_url(self, timeout: float) -> Callable[[DataFrame], DataFrame]:
        return partial(self.client.fetch_urls, timeout=timeout)

    def _logged(self, table: str) -> DataFrame:
        """Read a table, creating it if missing so other jobs can read it even if it stays empty."""
        path = table_path(self.data_dir, table)
        if not Folder(self.spark, path).count("*.parquet"):
            empty_table(self.spark, table).write.mode("append").parquet(path)
        return conform_to_schema(self.spark.read.parquet(path), table)

    def _fetch(
        self, table: str, tasks: DataFrame, fetch_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run the tasks in batches and append the responses, with ids above all existing ones.

        Returns the new rows.
        """
        existing = self._logged(table)
        tasks = materialize(tasks)
        id_column = existing.columns[0]
        last_id = existing.agg(zeroifnull(F.max(id_column))).first()[0]
        num_buckets = math.ceil(
            tasks.count() / (self.tasks_per_save * self.client.connections)
        )
        bucketed = tasks.withColumn(
            "portion", pmod(F.hash(*tasks.columns), lit(num_buckets or 1))
        )
        # Sort by bucket so that Parquet statistics let each read skip the other buckets.
        queue = stash(bucketed.orderBy("portion"))
        for batch_no, (first, last) in enumerate(
            iter_adaptive_ranges(num_buckets, self.seconds_per_save)
        ):
            first_id = (
                last_id + 1 + (batch_no * self.client.connections << _ID_BITS_PER_TASK)
            )
            responses = fetch_fn(
                queue.filter(col("portion").between(first, last))
            ).withColumns(
                {
                    id_column: monotonically_increasing_id() + first_id,
                    "body": _decode_body(),
                }
            )
            writer = conform_to_schema(responses, table).write.options(
                **LARGE_ROW_PARQUET_OPTIONS
            )
            writer.mode("append").parquet(table_path(self.data_dir, table))
        return self._logged(table).filter(col(id_column) > last_id)


def crawl_portal(
    crawler: Crawler, datasets: DataFrame, api_url: str, retry: bool = False
) -> DataFrame:
    """Add a crawl of these datasets to the folder's `CrawlStore`, or resume an interrupted one.

    With ``retry``, only retry the failed requests of the last finished crawl.
    """
    store = CrawlStore(crawler.spark, crawler.data_dir)
    retry_dir = store.last_finished() if retry else None
    crawler = replace(crawler, data_dir=retry_dir or store.upcoming())
    report = crawler.crawl_resources(crawler.crawl_catalogs(datasets, api_url), api_url)
    if not retry_dir:
        store.finish()
    return report


def iter_adaptive_ranges(
    count: int, seconds: float, clock: Callable[[], float] = time.monotonic
) -> Iterator[tuple[int, int]]:
    """Split ``range(count)`` into adaptively sized batches, and yield their inclusive bounds.

    A batch is capped at half the size of all previous batches combined, and at what the caller can
    process in ``seconds`` at the last batch's throughput. The minimum batch size is one.
    """
    processed, batch_size = 0, 1
    while processed < count:
        start_time = clock()
        yield processed, min(processed + batch_size, count) - 1
        elapsed = clock() - start_time
        processed = processed + batch_size
        max_batch_size = int(batch_size * seconds / elapsed) if elapsed else count
        batch_size = max(1, min(processed // 2, max_batch_size))


def _get_page_progress(resource_ids: DataFrame, summaries: DataFrame) -> DataFrame:
    progress = resource_ids.join(
        follow_pages(summaries).resources, "resource_id", "left"
    )
    return stash(progress.fillna({"state": "missing", "pages": 0, "next_offset": 0}))


def _decode_body() -> Column:
    return when(isnotnull("content"), charsets.decode(col("content"), lit("utf-8")))
