"""An append-only, hash-bucketed table of stream history that each batch can look up by key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from grantlake.operators.joins import salted_semi_join
from grantlake.session import stash
from grantlake.sinks.upserts import COMPACT_EVERY
from grantlake.sinks.versions import VersionedFolder

NUM_BUCKETS = 64


def append(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int = NUM_BUCKETS,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Append rows, partitioned by the hash of ``key``. Duplicates don't affect distinct counts.

    Every ``compact_every`` calls, the ledger is compacted and deduplicated, which bounds its file
    count. The number of ``buckets`` is fixed by the first call.
    """
    spark = df.sparkSession
    table = VersionedFolder(spark, path)
    live_versions = table.live()
    buckets = live_versions[0].tags["buckets"] if live_versions else buckets
    df = df.withColumn("bucket", _bucket(key, buckets))
    if should_compact := len(live_versions) >= compact_every:
        df = reduce(
            DataFrame.unionByName, (v.read_parquet(spark) for v in live_versions), df
        ).distinct()
    draft = table.draft(
        df.schema, buckets=buckets, partial=bool(live_versions) and not should_compact
    )
    # Rebalance to split buckets skewed by a hot key, and sort by key to enable data skipping.
    sorted_df = df.hint("rebalance", "bucket").sortWithinPartitions("bucket", key)
    sorted_df.write.partitionBy("bucket").parquet(draft.location)
    table.commit(draft)


def read_rows_by_key(keys_df: DataFrame, path: str) -> DataFrame:
    """Read the rows matching the single-column ``keys_df``, scanning only those keys' buckets."""
    spark = keys_df.sparkSession
    keys_df = stash(keys_df.distinct())
    live_versions = VersionedFolder(spark, path).live()
    bucket_col = _bucket(keys_df.columns[0], live_versions[0].tags["buckets"])
    bucket_ids = keys_df.agg(collect_set(bucket_col)).first()[0]
    ledger_df = reduce(
        DataFrame.unionByName,
        (version.read_parquet(spark) for version in live_versions),
    )
    return salted_semi_join(
        ledger_df.filter(col("bucket").isin(bucket_ids)), keys_df
    ).drop("bucket")


def _bucket(key: str, buckets: int) -> Column:
    return pmod(F.hash(key), lit(buckets))
