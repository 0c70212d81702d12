"""Versioned storage for successive crawls of a portal in one data folder.

Each crawl logs its responses to its own folder, ``crawls/<number>``, and writes a marker file on
completion. Jobs read the last finished crawl, so they never see a partial crawl or a mix of two.
"""

from pyspark.sql import SparkSession

from grantlake.storage import Folder

_FINISHED_MARKER = "finished"


class CrawlStore:
    """Tracks the crawls stored in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = Folder(spark, f"{data_dir}/crawls")

    def last_finished(self) -> str | None:
        """Return the folder of the last finished crawl, or None if there is none."""
        crawl_number = self._finished_count()
        return self._path(crawl_number) if crawl_number else None

    def upcoming(self) -> str:
        """Return the next crawl's folder, which holds any output of an interrupted attempt."""
        return self._path(self._finished_count() + 1)

    def finish(self) -> None:
        """Mark the upcoming crawl as finished, making it the one that jobs read."""
        self._folder.create_text(
            f"{self._finished_count() + 1:06d}.{_FINISHED_MARKER}", ""
        )

    def _finished_count(self) -> int:
        markers = self._folder.names(f"*.{_FINISHED_MARKER}")
        return int(markers[-1].partition(".")[0]) if markers else 0

    def _path(self, crawl_number: int) -> str:
        return f"{self._folder.path}/{crawl_number:06d}"
