"""Tests for what readers see during and after successful, failed and repeated builds."""

import os
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from grantlake.functions.text import title_case
from grantlake.models import gold
from grantlake.models.silver import cast_valid_awards
from grantlake.plans import build, merge
from grantlake.sinks.csv_files import read_csv, write_csv
from grantlake.sinks.upserts import read_upserted, upsert
from grantlake.sinks.versions import NotPublishedError, VersionedFolder
from grantlake.sinks.warehouse import Warehouse
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    make_timestamp,
    collect_tuples,
)

# Synthetic award records.
AWARDS = [
    (
        "1",
        "2020",
        "UFX",
        "UNIVERSIDADE DE X",
        "BIC/JÚNIOR",
        "10",
        "Zélia",
        "4800",
        "2020-12-30",
    ),
    (
        "2",
        "2020.0",
        "ET-QA",
        "CENTRO D'ÁGUA",
        "(pós) 2A",
        "10",
        "Álvaro",
        "1.2e3",
        "2021-01-04",
    ),
    ("3", "2021", "AAA", "X", "p", "11", "", "0", None),
    ("3", "2021", "BBB", "Y", "a_b", "11", None, "null", "2021-01-01T10:00:00"),
    ("4", "2021", "CCC", "Z", "q", "12", " ", "10", "2021-01-01"),
    ("4", "2021", None, None, None, None, "ana", "20", "2021-01-02"),
]
INVALID_AWARD = ("5", "2020.5", None, None, None, "13", "Bia", "1.234,56", None)
TASK_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


def failing(rows):
    return rows.filter(assert_true(col("id") < 90, "made-up failure").isNull())


def get_row_counts(warehouse):
    return dict(
        collect_tuples(
            build.measure_relations(warehouse).select("relation", "row_count")
        )
    )


def test_star_schema_dimensions_match_expected_rows(spark):
    star = gold.Star.of(cast_valid_awards(make_df(spark, "award_records", AWARDS)))
    assert_rows_equal(star.holders, [("10", "Álvaro"), ("12", " ")])
    assert_rows_equal(
        star.institutions,
        [
            ("1", "Ufx", "Universidade De X", "Bic/Júnior"),
            ("2", "Et-Qa", "Centro D'Água", "(Pós) 2a"),
            ("3", "Bbb", "Y", "A_B"),
            ("4", None, None, None),
        ],
    )
    calendar_rows = sorted(collect_tuples(star.calendar))
    assert len(calendar_rows) == 6
    assert calendar_rows[2][:7] == (
        date(2021, 1, 1),
        1,
        "01",
        "Janeiro",
        2021,
        "Sexta-feira",
        53,
    )
    assert calendar_rows[1][7:] == (
        "Bim 6º",
        "Tri 4º",
        "Sem 2º",
        "2020-12-31",
        "2020-12",
        "2020-12",
    )


def test_title_case_uppercases_leading_digraphs(spark):
    names_df = make_df(spark, "name string", [("ǆa aǄ",), ("x-ǳ",)])
    assert_rows_equal(names_df.select(title_case("name")), [("Ǆa Aǆ",), ("X-Ǳ",)])


def test_failed_publish_preserves_all_existing_tables(spark, warehouse):
    warehouse.publish_all({"gold.a": spark.range(2), "gold.b": spark.range(3)})
    with pytest.raises(TASK_FAILURE_ERRORS, match="made-up failure"):
        warehouse.publish_all(
            {"gold.a": spark.range(9), "gold.b": failing(spark.range(100))}
        )

    assert [warehouse.read(name).count() for name in warehouse.relations()] == [2, 3]
    assert spark.table(warehouse.catalog_name("gold.b")).count() == 3
    assert len(warehouse.unused_folders()) == 2


def test_republish_updates_views_and_preserves_reader_snapshots(spark, warehouse):
    first_version_df = warehouse.publish("bronze.t", spark.range(1))
    warehouse.publish_view("raw.t", "bronze.t")
    view_name = warehouse.catalog_name("raw.t")

    warehouse.publish("bronze.t", spark.range(5, 7))
    assert_rows_equal(spark.table(view_name), [(5,), (6,)])
    warehouse.publish("bronze.t", make_df(spark, "name string, id int", [("x", 1)]))
    assert_rows_equal(spark.table(view_name), [("x", 1)])

    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert_rows_equal(first_version_df, [(0,)])


def test_attach_registers_tables_from_warehouse_root(spark, tmp_path):
    root = f"{tmp_path}/it's a folder"
    Warehouse(spark, root, "before_").publish("gold.t", spark.range(3))
    reopened = Warehouse(spark, root, "after_")
    reopened.attach()
    assert spark.table("after_gold.t").count() == 3
    with pytest.raises(NotPublishedError):
        reopened.read("gold.other")


def test_publish_does_not_overwrite_managed_table(spark, warehouse):
    warehouse.publish("gold.first", spark.range(1))
    spark.range(4).write.saveAsTable(warehouse.catalog_name("gold.theirs"))
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.publish("gold.theirs", make_df(spark, "name string", [("x",)]))
    assert spark.table(warehouse.catalog_name("gold.theirs")).count() == 4
    assert not warehouse.exists("gold.theirs")


def test_invalid_rows_are_quarantined_or_fail_strict_build(spark, warehouse):
    build.publish_silver(
        warehouse, make_df(spark, "award_records", [AWARDS[0], INVALID_AWARD])
    )
    quarantined_df = warehouse.read(build.QUARANTINE).select(
        "_id", "ano", "failed_columns"
    )
    assert_rows_equal(quarantined_df, [("5", "2020.5", ["ano", "valortotalprevisto"])])

    input_df = make_df(spark, "award_records", [*AWARDS, INVALID_AWARD, INVALID_AWARD])
    with pytest.raises(build.MalformedAwardsError, match=r"2 rows .* ano = '2020\.5'"):
        build.publish_silver(warehouse, input_df, strict=True)
    assert_rows_equal(warehouse.read(build.SILVER).select("id"), [("1",)])


def test_build_stops_and_resumes_at_failed_model(spark, warehouse, monkeypatch):
    build.load_bronze(warehouse, make_df(spark, "award_records", AWARDS[:1]))
    build.build(warehouse, run_id="monday")
    build.load_bronze(warehouse, make_df(spark, "award_records", [*AWARDS, ("99",)]))

    with monkeypatch.context() as patch, pytest.raises(
        TASK_FAILURE_ERRORS, match="made-up failure"
    ):
        patch.setitem(build.GOLD_MODELS, build.FACT, failing)
        build.build(warehouse, run_id="tuesday")
    counts_after_failure = get_row_counts(warehouse)
    silver_files = warehouse.read(build.SILVER).inputFiles()
    build.build(warehouse, run_id="tuesday")
    counts_after_resume = get_row_counts(warehouse)

    assert [
        counts_after_failure[name] for name in ("silver", "fato_bolsa", "calendario")
    ] == [7, 1, 1]
    assert [
        counts_after_resume[name] for name in ("silver", "fato_bolsa", "calendario")
    ] == [7, 7, 6]
    assert warehouse.read(build.SILVER).inputFiles() == silver_files


def test_build_rejects_unknown_layers(warehouse):
    with pytest.raises(ValueError, match="platinum"):
        build.build(warehouse, ["platinum"])


def test_apply_changes_is_idempotent(spark, warehouse):
    build.publish_silver(warehouse, make_df(spark, "award_records", AWARDS))
    changes = [
        (1, make_timestamp(5), make_timestamp(), None, "3", "2030"),
        (2, make_timestamp(1), make_timestamp(9), False, "3", "2029"),
        (3, make_timestamp(), make_timestamp(), True, "4"),
        (4, make_timestamp(), make_timestamp(), False, None, "NA"),
    ]
    for _ in range(2):
        merge.apply_changes(warehouse, make_df(spark, "award_changes", changes * 2))
        merged_df = warehouse.read(build.SILVER)
        assert_rows_equal(
            merged_df.select("id", "ano"), [("1", 2020), ("2", 2020), ("3", 2030)]
        )
    quarantined_df = warehouse.read(merge.CHANGE_QUARANTINE).select(
        "change_id", "failed_columns"
    )
    assert_rows_equal(quarantined_df, [(4, ["_id", "ano"])])


def test_csv_output_is_replaced_only_on_successful_write(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_csv(spark.range(50), str(tmp_path))
    output_dir = write_csv(
        make_df(spark, "a string, b string", [(" x\\", 'y"\r\n')]), str(tmp_path)
    )
    with pytest.raises(TASK_FAILURE_ERRORS):
        write_csv(failing(spark.range(100)), str(tmp_path))

    assert_rows_equal(read_csv(spark, str(tmp_path)), [(" x\\", 'y"\r\n')])
    assert read_csv(spark, output_dir).columns == ["a", "b"]
    assert "notes.txt" in os.listdir(tmp_path)


def test_upsert_replaces_rows_by_key_and_compacts(spark, tmp_path):
    for batch_id in range(5):
        batch_df = make_df(
            spark,
            "key string, value int",
            [(None, batch_id), (str(batch_id), batch_id)],
        )
        upsert(batch_df, str(tmp_path), ["key"], compact_every=3)
    assert_rows_equal(
        read_upserted(spark, str(tmp_path)),
        [(None, 4), *((str(n), n) for n in range(5))],
    )
    assert len(VersionedFolder(spark, str(tmp_path)).live()) == 2
