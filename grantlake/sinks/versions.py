"""Atomic output replacement using versioned folders and a commit log.

Spark's overwrite mode deletes before it writes, so a failed job destroys the previous output.
Here each write goes to a new subfolder, and a small numbered commit file then makes it the current
version. No data is moved, which suits object stores, and nothing is ever deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantlake.storage import Folder


class NotPublishedError(LookupError):
    """Raised when reading an output that has no committed version."""


@dataclass(frozen=True)
class Version:
    """The location, schema and writer-supplied tags of one version of an output."""

    location: str
    schema: StructType
    tags: dict[str, Any]

    def read_parquet(self, spark: SparkSession) -> DataFrame:
        """Read this version as a snapshot, unaffected by later commits."""
        return spark.read.schema(self.schema).parquet(self.location)


class VersionedFolder:
    """A versioned output that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{self._folder.path}/_commits")

    def draft(self, schema: StructType, **tags: Any) -> Version:
        """Allocate a new version to write. It is invisible to readers until committed."""
        return Version(
            f"{self._folder.path}/version-{uuid.uuid4().hex[:12]}", schema, tags
        )

    def commit(self, version: Version) -> None:
        """Commit a fully written draft as the current version."""
        record = {
            "folder": version.location.rpartition("/")[2],
            "schema": version.schema.jsonValue(),
            "tags": version.tags,
        }
        self._commits.create_text(
            _commit_name(self._commit_count() + 1), json.dumps(record)
        )

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions from newest to oldest."""
        for commit_number in range(self._commit_count(), 0, -1):
            record = json.loads(self._commits.read_text(_commit_name(commit_number)))
            location = f"{self._folder.path}/{record['folder']}"
            yield Version(
                location, StructType.fromJson(record["schema"]), record["tags"]
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._is_committed(1)

    def current(self) -> Version:
        """Return the latest committed version."""
        for version in self.newest_first():
            return version
        raise NotPublishedError(f"nothing has been published at {self._folder.path}")

    def live(self) -> list[Version]:
        """List the latest full version and all later ``partial`` versions, newest first."""
        versions = []
        for version in self.newest_first():
            versions.append(version)
            if not version.tags.get("partial"):
                break
        return versions

    def unused(self) -> list[str]:
        """List superseded versions and abandoned drafts, safe to delete once no job is running."""
        live_locations = {version.location for version in self.live()}
        all_locations = (
            f"{self._folder.path}/{name}" for name in self._folder.names("version-*")
        )
        return [
            location for location in all_locations if location not in live_locations
        ]

    def _commit_count(self) -> int:
        """Count commits by exponential search, since streams create too many to list each time."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._is_committed(n)
        )

    def _is_committed(self, commit_number: int) -> bool:
        return self._commits.exists(_commit_name(commit_number))


def _commit_name(commit_number: int) -> str:
    return f"{commit_number:08d}.json"
