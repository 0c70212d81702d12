"""Dimension lookups that salt hot keys to avoid data skew."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from grantlake.session import get_partition_count, get_shuffle_partitions

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 8
_MAX_HOT_KEYS = 1000

# Keep salt buckets much smaller than a partition, since several can hash to the same task.
_SALTS_PER_PARTITION = 32


def salted_lookup(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join one dimension to ``df``. See `salted_lookup_all`."""
    return salted_lookup_all(df, [(dimension, keys)])


def salted_lookup_all(
    df: DataFrame, dimensions: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left-join each ``(dimension, keys)`` to ``df``, salting the hot keys.

    Each hot key, including null, is salted in proportion to its frequency, and only the dimension
    rows of hot keys are replicated. No broadcast is forced, so dimensions may be as large as
    ``df``. Call `stash` first on a dimension that may be small: otherwise Spark shuffles ``df``
    before it knows the dimension's size.

    ``df`` must be read directly from a table or checkpoint. It is scanned twice, and the salt is
    derived from the row position, which distributes even duplicate rows and must be stable across
    task retries.
    """
    salt_counts_by_dimension = _estimate_salt_counts(
        df, [keys for _, keys in dimensions]
    )
    joined = df
    if any(salt_counts_by_dimension):
        joined = df.withColumn("_position", F.hash(monotonically_increasing_id()))
    for (dimension, keys), salt_counts in zip(dimensions, salt_counts_by_dimension):
        if salt_counts:
            joined = _salted_join(joined, dimension, keys, salt_counts)
        else:
            joined = joined.join(dimension, list(keys), "left")
    return joined.drop("_position")


def salted_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the materialized ``df`` with the distinct ``keys``, salting hot keys."""
    return _flag_matches(df, keys).filter(isnotnull("_listed")).select(df.columns)


def salted_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the materialized ``df`` with the distinct ``keys``, salting hot keys."""
    return _flag_matches(df, keys).filter(isnull("_listed")).select(df.columns)


def _flag_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    return salted_lookup(df, keys.withColumn("_listed", lit(True)), keys.columns)


def _salted_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
) -> DataFrame:
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    num_salts = when(
        _key_hash(keys).isin(*salt_counts), salt_count_map[_key_hash(keys)]
    ).otherwise(1)
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = reduce(or_, map(isnull, keys))
    salt = when(has_null_key, col("_position")).otherwise(pmod("_position", num_salts))
    return (
        df.withColumn("_salt", salt)
        .join(salted_dimension, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def _estimate_salt_counts(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Return a mapping from hot key hash to salt count for each key set.

    A key is hot if it would fill at least half a partition. Frequencies are estimated from a
    sample; they affect only the partitioning, never the join result.
    """
    salt_counts = [{} for _ in key_sets]
    if get_partition_count(df) <= 1:
        return salt_counts
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # The extra constant key counts all sampled rows, so it sorts first and gives the sample size.
    hashes = array(lit(0), *map(_key_hash, key_sets))
    top_keys = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(posexplode(hashes).alias("key_set", "key_hash"))
        .groupBy("key_set", "key_hash")
        .count()
        .orderBy(desc("count"), "key_set")
        .take(1 + len(key_sets) * min(2 * num_partitions, _MAX_HOT_KEYS))
    )
    for key_set, key_hash, sample_count in top_keys[1:]:
        partitions_filled = num_partitions * sample_count / top_keys[0]["count"]
        if partitions_filled >= 0.5 and sample_count >= _MIN_SAMPLE_COUNT:
            salt_counts[key_set - 1][key_hash] = min(
                sample_count, math.ceil(partitions_filled * _SALTS_PER_PARTITION)
            )
    return salt_counts


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so both sides hash equally even if their integer widths differ.
    return xxhash64(*(col(key).cast("string") for key in keys))
