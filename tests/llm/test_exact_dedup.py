import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from grantlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    prose,
    seniority,
    with_extra_columns,
)
from tests.support.tables import assert_rows_equal

WHITESPACE_VARIANTS = [" ", "  ", "\n", " \t", "\r\n "]
HOT_KEY_ROWS = [
    (3 * n - 100, prose("hot").replace(" ", WHITESPACE_VARIANTS[n % 5]))
    for n in range(150)
]
SHARED_PREFIX_ROWS = [(3 * n - 99, f"{prose('opening')} {n % 70}") for n in range(150)]
ROWS = HOT_KEY_ROWS + SHARED_PREFIX_ROWS + edge_case_rows()


def reference_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=seniority):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("ranges", [1, 16])
def test_duplicate_groups_match_reference_for_any_partition_count(
    spark, partitions, ranges
):
    partitions(ranges)
    groups = reference_groups(ROWS)
    expected = [
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, row in enumerate(group)
    ]
    assert_rows_equal(find_exact_duplicates(make_documents(spark, ROWS)), expected)
    assert_rows_equal(
        drop_exact_duplicates(make_documents(spark, ROWS)),
        with_extra_columns(group[0] for group in groups.values()),
    )


def test_hot_key_and_shared_prefix_do_not_skew_partitions(spark, partitions):
    partitions(10)
    partition_sizes_df = (
        find_exact_duplicates(make_documents(spark, HOT_KEY_ROWS + SHARED_PREFIX_ROWS))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) <= 40


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
