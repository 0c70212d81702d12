import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from grantlake.llm.sharding import find_range_boundaries, shard_documents, write_shards
from tests.llm.corpus import make_documents, edge_case_rows, prose, with_extra_columns
from tests.support.tables import assert_rows_equal, make_df, collect_tuples


def assert_gapless(shard_slots):
    counts = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_shards_are_balanced_under_skew_and_independent_of_partition_count(
    spark, partitions
):
    rows = [
        (n, prose(n if n % 3 else "hot", 10 + (n % 3) * (n % 7))) for n in range(3000)
    ]
    results = []
    for num_partitions in (2, 20):
        partitions(num_partitions)
        sharded_df = shard_documents(make_documents(spark, rows), 4, tolerance=0.01)
        results.append(
            sorted(
                collect_tuples(
                    sharded_df.select("shard", "slot", "size", "document.doc_id")
                )
            )
        )
    assert results[0] == results[1]
    assert_gapless([row[:2] for row in results[0]])
    shard_sizes = [
        sum(row[2] for row in results[0] if row[0] == shard) for shard in range(4)
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 4] * 4, rel=0.01)


def test_range_boundaries_have_exact_counts_on_skewed_keys(spark):
    rng = random.Random(6)
    keys = [-(2**63), 2**63 - 1, *range(500), *(2**n for n in range(10, 62))]
    rows = [(key, rng.randint(1, 9)) for key in keys]
    quantiles = [0.0, 0.1, 0.5, 0.95, 1.0]
    boundaries = find_range_boundaries(
        make_df(spark, "key bigint, size bigint", rows), [(q, 0) for q in quantiles]
    )
    for quantile, boundary in zip(quantiles, boundaries):
        sizes_below = [size for key, size in rows if key < boundary.key]
        assert (boundary.bytes_below, boundary.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert abs(sum(sizes_below) - quantile * sum(size for _, size in rows)) <= 4.5


@pytest.mark.parametrize("key", [None, "doc_id"])
def test_preserves_edge_case_rows(spark, key):
    sharded_df = shard_documents(
        make_documents(spark, edge_case_rows()), 16, key and col(key)
    )
    expected = [
        (*row, len((row[1] or "").encode()) + 1)
        for row in with_extra_columns(edge_case_rows())
    ]
    assert_rows_equal(sharded_df.select("document.*", "size"), expected)
    assert_gapless(collect_tuples(sharded_df.select("shard", "slot")))


def test_written_shards_are_sorted_by_key(spark, partitions, tmp_path):
    partitions(6)
    docs_df = make_documents(spark, [(n * 37 % 200, prose(n)) for n in range(200)])
    write_shards(shard_documents(docs_df, 2, col("doc_id")), str(tmp_path / "shards"))
    parts = [
        pq.read_table(path)
        for path in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    doc_ids = [doc["doc_id"] for part in parts for doc in part["document"].to_pylist()]
    assert doc_ids == list(range(200))


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents(spark, []), 16).isEmpty()
