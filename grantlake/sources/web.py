"""HTTP requests run inside Spark tasks. Failures are recorded as responses, never raised."""

import time
import urllib.error
import urllib.parse
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantlake.functions.json_text import parse
from grantlake.sources.connections import PooledOpener
from grantlake.sources.pages import page_extent

PAGE_SIZE = 10_000
API_TIMEOUT_SECONDS = 120
FILE_TIMEOUT_SECONDS = 300

_RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, status int, content_type string, content binary"
)
_BATCH_BYTES = 1 << 20
_BATCH_RESPONSES = 1000

_OPENER = PooledOpener()


class Response(NamedTuple):
    """An HTTP response. ``status`` is None if no response was received."""

    status: int | None = None
    content_type: str | None = None
    content: bytes | None = None


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request. Catalogs are untrusted, so non-HTTP schemes like ``file:`` are rejected."""
    if not url.lower().startswith(("http://", "https://")):
        return Response(400)
    try:
        encoded_url = urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=")
        with _OPENER.open(encoded_url, timeout=timeout) as response:
            return Response(
                response.status, response.headers.get("Content-Type"), response.read()
            )
    except urllib.error.HTTPError as error:
        with error:
            return Response(error.code, error.headers.get("Content-Type"))
    except (OSError, HTTPException, ValueError):
        return Response()


@dataclass(frozen=True)
class Client:
    """HTTP client with retries. ``connections`` caps concurrent requests across the cluster."""

    get: Callable[[str, float], Response] = http_get
    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 2.0

    def fetch_urls(self, requests_df: DataFrame, timeout: float) -> DataFrame:
        """Fetch each row's ``url`` and append the response columns."""
        return self._run(
            requests_df, "", lambda row: [self._answer(row["url"], timeout)]
        )

    def fetch_pages(self, ranges_df: DataFrame, api_url: str) -> DataFrame:
        """Paginate each ``resource_id`` from offset ``start``, adding a ``page_offset`` column.

        Pagination ends at ``stop`` if set, after ``max_pages``, or when no records remain.
        """
        return self._run(
            ranges_df, "page_offset bigint,", lambda row: self._pages(row, api_url)
        )

    def _run(
        self,
        requests_df: DataFrame,
        extra_columns: str,
        fetch_fn: Callable[[dict], Iterable[dict]],
    ) -> DataFrame:
        response_schema = StructType.fromDDL(extra_columns + _RESPONSE_SCHEMA)
        schema = StructType(
            requests_df.schema.toNullable().fields + response_schema.fields
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Flush by size as well as row count, so a task never buffers two large downloads.
            rows, buffered_bytes = [], 0
            for batch in batches:
                for request in batch.to_pylist():
                    for response in fetch_fn(request):
                        rows.append(request | response)
                        buffered_bytes += len(response["content"] or b"")
                        if (
                            buffered_bytes >= _BATCH_BYTES
                            or len(rows) >= _BATCH_RESPONSES
                        ):
                            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                            rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return requests_df.repartition(
            self.connections, *requests_df.columns
        ).mapInArrow(fetch_partition, schema)

    def _answer(self, url: str, timeout: float) -> dict:
        response = self.get(url, timeout)
        for retry in range(self.attempts - 1):
            if (
                response.status is not None
                and response.status != 429
                and response.status < 500
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            response = self.get(url, timeout)
        return {
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            **response._asdict(),
        }

    def _pages(self, page_range: dict, api_url: str) -> Iterator[dict]:
        offset = page_range["start"]
        stop = page_range["stop"]
        for _ in range(page_range["max_pages"]):
            limit = PAGE_SIZE if stop is None else min(PAGE_SIZE, stop - offset)
            # Use a deterministic sort order so ranges fetched by different tasks don't overlap.
            params = {
                "resource_id": page_range["resource_id"],
                "offset": offset,
                "limit": limit,
            }
            url = (
                f"{api_url}/datastore_search?{urllib.parse.urlencode(params)}&sort=_id"
            )
            response = self._answer(url, API_TIMEOUT_SECONDS)
            yield {"page_offset": offset, **response}

            record_count, total = _parse_page_counts(response["content"])
            offset += record_count
            stop = total if stop is None else stop
            if not record_count or (stop is not None and offset >= stop):
                return


def _parse_page_counts(body: bytes | None) -> tuple[int, int | None]:
    """Return a page's record count and total. The page itself is validated downstream."""
    match parse((body or b"").decode("utf-8-sig", "replace")):
        case {"success": True, "result": dict(result)}:
            return page_extent(result)[:2]
    return 0, None
