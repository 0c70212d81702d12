"""Tests that sketches meet their error bounds and the audit sample is unbiased and deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql.functions import col, lit

from grantlake.quality import audit
from grantlake.reports import sketches
from tests.support.tables import assert_rows_equal, read_release_rows, collect_tuples


def test_approx_distinct_holders_within_five_percent(spark, data_dir):
    holders = defaultdict(list)
    for row in read_release_rows(data_dir):
        if row["programme"] and row["holder"] and row["ano"] is not None:
            for group_key in product([row["programme"], None], [row["ano"], None]):
                holders[group_key].append(row["holder"])

    result_df = sketches.approx_distinct_holders(spark, data_dir)

    assert_rows_equal(
        result_df.drop("holders"),
        [(*group_key, len(names)) for group_key, names in holders.items()],
    )
    for programme, year, _, estimate in collect_tuples(result_df):
        exact = len(set(holders[programme, year]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantile_rank_error_within_half_percent(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_release_rows(data_dir):
        if row["programme"] and row["amount"] is not None:
            amounts[row["programme"]].append(row["amount"])

    result = collect_tuples(sketches.approx_amount_quantiles(spark, data_dir))

    assert sorted(row[:2] for row in result) == sorted(
        product(amounts, sketches.PERCENTILES)
    )
    for programme, pct, count, amount in result:
        sorted_amounts = sorted(amounts[programme])
        ranks = range(
            bisect_left(sorted_amounts, amount) + 1,
            bisect_right(sorted_amounts, amount) + 1,
        )
        assert count == len(sorted_amounts)
        assert any(abs(rank - count * pct / 100) <= 1 + count / 200 for rank in ranks)


def test_sample_takes_up_to_25_ids_per_stratum(spark, data_dir):
    strata = defaultdict(set)
    for row in read_release_rows(data_dir):
        if row["programme"] and row["ano"] is not None and row["id"] is not None:
            strata[row["programme"], row["ano"]].add(row["id"])

    sample = collect_tuples(audit.audit_sample(spark, data_dir))

    assert len(set(sample)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        s: min(25, len(ids)) for s, ids in strata.items()
    }
    assert all(
        row[2] in strata[row[:2]] and row[3] == len(strata[row[:2]]) for row in sample
    )


def test_sample_is_unbiased_and_independent_of_order_and_duplicates(spark):
    releases_df = spark.range(10_000, 20_000).select(
        lit("P").alias("programme"),
        (col("id") % 40).alias("ano"),
        col("id").cast("string"),
    )
    lower_half_df = releases_df.filter("id < '15000'")

    sample = collect_tuples(audit.stratified_sample(releases_df))

    assert 0.45 < sum(row[2] < "15000" for row in sample) / len(sample) < 0.55
    assert_rows_equal(
        audit.stratified_sample(
            lower_half_df.union(releases_df).union(lower_half_df).repartition(5)
        ),
        sample,
    )
