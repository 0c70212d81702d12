"""Tests that merging change batches incrementally yields the same silver and gold as a full rebuild."""

import pytest

from grantlake.crosscheck import build_duckdb_sql
from grantlake.models import gold
from grantlake.plans import build, merge
from grantlake.sinks.warehouse import Warehouse
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    make_timestamp,
    run_sql,
    collect_tuples,
    write_tables,
)


def make_award(record_id, scholarship_id, holder, day):
    """Build a synthetic award record."""
    return (
        record_id,
        "2020",
        f"at {holder}",
        None,
        "p",
        scholarship_id,
        holder,
        "5",
        f"2020-01-{day}",
    )


def make_change(change_id, minute, award, withdrawn=None):
    return (change_id, make_timestamp(minute), make_timestamp(), withdrawn, *award)


AWARDS = [
    make_award("1", "a", "Ana", 10),
    make_award("2", "a", "Bia", 12),
    make_award("3", "b", "Caio", 20),
    make_award("3", "c", "Davi", 13),
    make_award(None, None, "Eva", 12),
]
BATCHES = [
    [
        make_change(1, 5, make_award("1", "d", "Ana", 11)),
        make_change(2, 5, ["3"], withdrawn=True),
    ],
    [
        make_change(3, 1, make_award("3", "b", "Old", 30)),
        make_change(4, 1, make_award("1", "a", "Aaa", 10)),
    ],
    [
        make_change(5, 5, make_award("9", "d", "Abel", 15)),
        make_change(6, 9, make_award("2", "a", "Bad", 99)),
    ],
]


def rebuild_from_scratch(spark, data_dir):
    silver_df = spark.createDataFrame(
        run_sql(build_duckdb_sql("awards_merge"), data_dir)
    )
    return collect_tuples(silver_df), collect_tuples(gold.Star.of(silver_df).stacked())


@pytest.fixture
def built(spark, warehouse):
    build.load_bronze(warehouse, make_df(spark, "award_records", AWARDS))
    build.build(warehouse)
    return warehouse


def assert_matches_full_rebuild(warehouse, folder, changes):
    data_dir = write_tables(folder, award_records=AWARDS, award_changes=changes)
    expected_silver, expected_gold = rebuild_from_scratch(warehouse.spark, data_dir)
    assert_rows_equal(warehouse.read(build.SILVER), expected_silver)
    assert_rows_equal(build.stored_star(warehouse).stacked(), expected_gold)


def test_incremental_gold_matches_full_rebuild(spark, data_dir):
    assert_rows_equal(
        merge.incremental_gold(spark, data_dir),
        rebuild_from_scratch(spark, data_dir)[1],
    )


@pytest.mark.parametrize("steps", [[0, "build", 1, 2], [2, 1, 0, 1, "build"]], ids=str)
def test_handles_out_of_order_batches_and_interleaved_builds(
    spark, built, tmp_path, steps
):
    for step in steps:
        if step == "build":
            build.build(built)
        else:
            merge.apply_changes(built, make_df(spark, "award_changes", BATCHES[step]))
    assert_matches_full_rebuild(
        built, tmp_path, [row for batch in BATCHES for row in batch]
    )
    assert_rows_equal(built.read(build.HOLDERS), [("a", "Bia"), ("d", "Abel")])
    assert_rows_equal(built.read(merge.CHANGE_QUARANTINE).select("change_id"), [(6,)])


@pytest.mark.parametrize("table", [build.FACT, build.APPLIED_CHANGES])
def test_retrying_batch_recovers_from_failure_between_table_commits(
    spark, built, tmp_path, table
):
    class FailingWarehouse(Warehouse):
        def commit(self, relation, draft):
            if relation == table:
                raise OSError("made-up crash")
            super().commit(relation, draft)

    batch_df = make_df(spark, "award_changes", BATCHES[0])
    with pytest.raises(OSError, match="made-up crash"):
        merge.apply_changes(FailingWarehouse(spark, built.root, built.prefix), batch_df)
    merge.apply_changes(built, batch_df)
    assert_matches_full_rebuild(built, tmp_path, BATCHES[0])
