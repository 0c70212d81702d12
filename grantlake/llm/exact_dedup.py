"""Exact deduplication by range partitioning and sorting on the full text.

Range boundaries are sampled from the normalized texts. Spark's external sort makes equal texts
adjacent within a partition, and each is compared in full with the previous row. Each text is
shuffled only once.

To keep boundaries small, the range key consists of a text prefix, the text's digest and an id. The
digest spreads out texts with a common prefix, and the id spreads a heavily skewed duplicate group
across partitions. Each boundary splits at most one group, and these are aggregated separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    sha2,
    struct,
    substring,
)

from grantlake.llm.documents import WHITESPACE_PATTERN, document_id, text_or_empty
from grantlake.llm.ranges import find_range_index
from grantlake.session import get_shuffle_partitions

_BOUNDARY_KEY_BYTES = 32
_SAMPLES_PER_RANGE = 60
_MAX_SAMPLES = 500_000

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = (
    rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))"
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are duplicates if their texts match after `normalize_whitespace`. Each group keeps exactly
    one row, the one with the smallest id (``keep_id``); null ids sort last. Null text matches empty
    text but not whitespace-only text. Identical rows all count toward ``group_size``, and only one
    is kept. Empty input returns an empty DataFrame.
    """
    grouped_df = _group_duplicates(docs.select("doc_id", "text"))
    return grouped_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with their original text and columns."""
    return _group_duplicates(docs).filter("kept").select("document.*")


def _group_duplicates(docs: DataFrame) -> DataFrame:
    boundaries = _sample_range_boundaries(
        docs, get_shuffle_partitions(docs.sparkSession)
    )
    keyed_df = _add_range_key(docs).withColumn(
        "range", find_range_index(col("key"), list(boundaries), "string")
    )
    boundary_groups_df = (
        keyed_df.filter(col("text_sha256").isin(list(boundaries.values())))
        .groupBy("text_sha256", "content")
        .agg(
            F.min("doc_id").alias("least_id"),
            count("*").alias("all_rows"),
            F.min("range").alias("first_range"),
        )
        .drop("content")
    )
    # Normalizing again after the shuffle is cheaper than shuffling both versions of the text.
    partitioned_df = keyed_df.drop("content", "key").repartitionById(
        len(boundaries) + 1, "range"
    )
    runs_df = _find_duplicate_runs(
        partitioned_df.withColumn(
            "content", normalize_whitespace(text_or_empty("document.text"))
        )
    )
    return runs_df.join(
        broadcast(boundary_groups_df), "text_sha256", "left"
    ).withColumns(
        {
            "keep_id": coalesce("least_id", "run_id"),
            "group_size": coalesce("all_rows", "run_rows"),
            "kept": col("opens_run")
            & (col("range") == coalesce("first_range", "range")),
        }
    )


def _find_duplicate_runs(partitioned_df: DataFrame) -> DataFrame:
    """Sort each range partition and find runs of equal texts by comparing adjacent rows."""
    range_window = Window.partitionBy("range")
    content_window = range_window.orderBy("content", asc_nulls_last("doc_id"))
    flagged_df = partitioned_df.withColumns(
        {
            "opens_run": ~col("content").eqNullSafe(
                lag("content").over(content_window)
            ),
            "place": row_number().over(content_window),
        }
    )
    run_window = Window.partitionBy("range", "run")
    return (
        flagged_df.drop("content")
        .withColumn("run", count_if("opens_run").over(range_window.orderBy("place")))
        .withColumn("run_id", F.min("doc_id").over(run_window))
        .withColumn("run_rows", count("*").over(run_window))
    )


def _add_range_key(docs: DataFrame) -> DataFrame:
    """Add the normalized ``content`` and the compact ``key`` used for range partitioning."""
    prefix = F.hex(substring(col("content").cast("binary"), 1, _BOUNDARY_KEY_BYTES))
    # Flipping the sign bit makes hex ids sort in numeric order. Null ids become "~" and sort last.
    sortable_id = lpad(F.hex(col("doc_id").bitwiseXOR(-(2**63))), 16, "0")
    key = concat_ws(" ", prefix, "text_sha256", coalesce(sortable_id, lit("~")))
    content = normalize_whitespace(text_or_empty()).alias("content")
    return (
        docs.select(struct("*").alias("document"), document_id(), content)
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("key", key)
    )


def _sample_range_boundaries(docs: DataFrame, num_ranges: int) -> dict[str, str]:
    """Return the range boundary keys in sorted order, each mapped to its text's digest.

    The sample only affects partition balance. The result is the same for any boundaries.
    """
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample_df = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    sample = sorted(_add_range_key(sample_df).select("key", "text_sha256").collect())
    return (
        dict(sample[len(sample) * i // num_ranges] for i in range(1, num_ranges))
        if sample
        else {}
    )
