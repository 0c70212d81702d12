"""A merge-on-read Parquet table that supports streaming upserts without a rewrite per batch."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantlake.operators.rows import first_per_key
from grantlake.sinks.versions import VersionedFolder

COMPACT_EVERY = 20


def upsert(
    df: DataFrame, path: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY
) -> None:
    """Idempotently insert or replace rows by key. ``df`` must have one row per key.

    Only the given rows are written. Every ``compact_every`` calls the whole table is compacted,
    which bounds the cost of reading it.
    """
    spark = df.sparkSession
    table = VersionedFolder(spark, path)
    live_versions = table.live()
    should_compact = len(live_versions) >= compact_every
    if should_compact:
        df = _merge_versions(
            [df, *(version.read_parquet(spark) for version in live_versions)], keys
        )
    draft = table.draft(
        df.schema, keys=list(keys), partial=bool(live_versions) and not should_compact
    )
    df.write.parquet(draft.location)
    table.commit(draft)


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest row for each key."""
    table = VersionedFolder(spark, path)
    keys = table.current().tags["keys"]
    return _merge_versions(
        [version.read_parquet(spark) for version in table.live()], keys
    )


def _merge_versions(
    dfs_newest_first: list[DataFrame], keys: Sequence[str]
) -> DataFrame:
    if len(dfs_newest_first) == 1:
        return dfs_newest_first[0]
    dfs_with_age = [
        df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
    ]
    return first_per_key(
        reduce(DataFrame.unionByName, dfs_with_age), keys, "_age"
    ).drop("_age")
