"""Test that skew-resistant operators match naive implementations and distribute hot keys."""

import random
import statistics
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lag,
    lead,
    least,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from grantlake.operators import ordered
from grantlake.operators.chains import find_reachable_positions
from grantlake.operators.components import with_components
from grantlake.operators.joins import salted_lookup
from grantlake.operators.ranks import expand_numbered, find_middle_values
from grantlake.operators.similarity import find_similar_sets
from grantlake.session import materialize
from tests.support.graphs import connected_components
from tests.support.tables import assert_rows_equal, make_df, collect_tuples


def get_max_partition_share(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_lookup_distributes_identical_hot_key_rows(spark, hot_key):
    keys = [(hot_key,)] * 9000 + [(str(n),) for n in range(1000)]
    skewed_df = materialize(make_df(spark, "key string", keys))
    values = {"hot": 1, "5": 2, "unused": 3}
    dimension_df = make_df(spark, "key string, value int", [*values.items(), (None, 4)])

    joined_df = salted_lookup(skewed_df, dimension_df, ["key"])

    assert_rows_equal(joined_df, [(key, values.get(key)) for (key,) in keys])
    assert get_max_partition_share(joined_df) < 0.45


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_window_functions(spark, keys):
    rng = random.Random(0)
    key_choices = ["hot"] * 12 + [None, None, *"abz"]
    data = [
        (rng.choice(key_choices), n, rng.choice([None, rng.randrange(-50, 50)]))
        for n in range(400)
    ]
    df = make_df(spark, "key string, n int, value int", data)
    value, n = col("value"), col("n")
    window = Window.partitionBy(*keys).orderBy(n)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    result_df = ordered.scan_in_order(
        df,
        keys,
        ["n"],
        before=ordered.sum_before(value),
        after=ordered.sum_after(n),
        greatest=ordered.max_before(value),
        previous=ordered.lag_value(n),
        following=ordered.lead_value(n),
    )

    expected_df = df.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)),
        zeroifnull(F.sum(n).over(window.rowsBetween(1, Window.unboundedFollowing))),
        F.max(value).over(preceding_window),
        lag(n).over(window),
        lead(n).over(window),
    )
    assert_rows_equal(result_df, collect_tuples(expected_df))


def test_middle_values_match_exact_low_and_high_medians(spark):
    rng = random.Random(0)
    groups = {
        size: rng.choices(range(size // 2 + 2), k=size)
        for size in [*range(1, 30), 1000]
    }
    df = make_df(
        spark,
        "key int, value int",
        [(k, v) for k in groups for v in [*groups[k], None]],
    )
    assert_rows_equal(
        find_middle_values(df, ["key"], "value"),
        [
            (key, statistics.median_low(v), statistics.median_high(v))
            for key, v in groups.items()
        ],
    )


def test_expand_numbered_distributes_large_count_across_partitions(spark):
    counts_df = make_df(spark, "skipped int, copies int", [(5, 500_001), (9, 0)])
    numbered_df = expand_numbered(counts_df, col("skipped"), col("copies"), "n")
    summary_df = numbered_df.agg(
        F.min("n"), F.max("n"), count("n"), count_distinct("n")
    )
    assert_rows_equal(summary_df, [(6, 500_006, 500_001, 500_001)])
    assert get_max_partition_share(numbered_df) < 0.5


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_long_path_star_and_isolated_nodes(
    spark, links_per_task
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(200, 1200)]
        + [(1300, None)]
    )
    nodes = range(1310)
    edges_df = make_df(spark, "a int, b int", edges).repartition(5, "b")
    nodes_df = make_df(spark, "id int", [(n,) for n in nodes])
    components_df = with_components(nodes_df, "id", edges_df, links_per_task)
    groups_df = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("id")))
        .drop("component")
    )
    assert_rows_equal(
        groups_df, [(sorted(group),) for group in connected_components(nodes, edges)]
    )


def test_reachable_positions_are_found_across_blocks_and_levels(spark):
    rng = random.Random(0)
    edges = {
        (key, position): position + rng.choice([1, 2, 3, 11])
        for key, density in enumerate([1.0, 0.99, 0.9, 0.5, 0.2])
        for position in range(-3, 300)
        if rng.random() < density
    }
    expected = []
    for key in range(5):
        position = 0
        while position := edges.get((key, position)):
            expected.append((key, position))
    rows = [(*source, target) for source, target in edges.items()]
    edges_df = materialize(
        make_df(spark, "key int, position bigint, target bigint", rows)
    )
    assert_rows_equal(find_reachable_positions(edges_df, "key", block_bits=3), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.75])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    sets = {
        n: set(rng.sample(range(12), rng.randint(1, 10))) | {100 + n // 2}
        for n in range(80)
    }
    members_df = make_df(
        spark, "set_id int, member int", [(n, m) for n in sets for m in sets[n]]
    )
    sets_df = materialize(
        members_df.groupBy("set_id").agg(collect_list("member").alias("members"))
    )
    pairs_df = find_similar_sets(sets_df, threshold).select(
        least("set_a", "set_b"), greatest("set_a", "set_b"), "similarity"
    )
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    assert_rows_equal(pairs_df, [pair for pair in scored_pairs if pair[2] >= threshold])
