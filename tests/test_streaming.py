"""Test that streams match batch results regardless of batch boundaries, restarts or replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from grantlake.sinks.upserts import read_upserted
from grantlake.sinks.versions import VersionedFolder
from grantlake.sources.tables import SCHEMAS, table_path
from grantlake.streaming import awards, extraction, ledger
from grantlake.streaming.backfill import backfill
from grantlake.streaming.runner import await_all, stream_table
from tests.support.tables import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    make_timestamp,
)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Run a job one micro-batch at a time, injecting a single crash after the second commit."""
    original_commit = VersionedFolder.commit
    commits = []

    def commit_and_crash(folder, version):
        original_commit(folder, version)
        commits.append(version)
        if len(commits) == 2:
            raise OSError("made-up crash")

    def run(job, table, *batches):
        source_dir = tmp_path / "inbox"
        target = str(tmp_path / "target")
        source_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table]),
                Path(source_dir, f"{batch_id}.parquet"),
            )
            stream_df = stream_table(spark, str(source_dir), table)
            try:
                await_all(job(stream_df, target))
            except StreamingQueryException as exc:
                assert "made-up crash" in str(exc)
                await_all(job(stream_df, target))
        return target

    monkeypatch.setattr(VersionedFolder, "commit", commit_and_crash)
    return run


def make_award(**overrides):
    return {
        "ano": "2020",
        "valortotalprevisto": "5",
        "datadisponibilizacao": "2020-01-31",
        **overrides,
    }


def page(response_id, offset, record_count, total="null", minute=0, status=200, of="r"):
    body = f'{{"success": true, "result": {{"total": {total}, "records": {[1] * record_count}}}}}'
    return (response_id, of, offset, make_timestamp(minute), status, body)


def test_ingest_writes_each_row_exactly_once(spark, replay):
    target = replay(
        awards.ingest_silver,
        "award_records",
        [make_award(), make_award()],
        [make_award(), make_award(ano="NA"), make_award(valortotalprevisto="1,5"), {}],
    )
    assert_rows_equal(
        awards.count_ingested_rows(spark, target),
        [
            ("silver", 2020, 3, 15.0),
            ("silver", None, 1, None),
            ("quarantine", 2020, 1, None),
            ("quarantine", None, 1, None),
        ],
    )


def test_ingest_recovers_from_mid_batch_failure(spark, tmp_path):
    source_dir = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    make_df(
        spark, "award_records", [make_award(_id=str(n)) for n in range(40)]
    ).write.parquet(source_dir)
    stream_df = stream_table(spark, source_dir, "award_records")
    failing_df = stream_df.filter(
        assert_true(col("_id") != "39", "made-up crash").isNull()
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        await_all(awards.ingest_silver(failing_df, target))
    await_all(awards.ingest_silver(stream_df, target))
    assert_rows_equal(
        awards.count_ingested_rows(spark, target), [("silver", 2020, 40, 200.0)]
    )


@pytest.mark.parametrize("files", [1, 4])
def test_backfill_casts_input_and_resumes_from_rocksdb_state_for_any_file_count(
    spark, tmp_path, files
):
    awards_df = make_df(
        spark, "award_records", [make_award(_id=str(i % 7)) for i in range(40)]
    )
    mistyped_df = awards_df.withColumn("_id", col("_id").cast("int")).repartition(files)
    mistyped_df.write.parquet(table_path(str(tmp_path), "award_records"))
    original_conf, queries = spark.conf.getAll, []

    def job(stream_df, target):
        queries.extend(awards.maintain_monthly_totals(stream_df, target))
        return queries[-1:]

    target = backfill(spark, str(tmp_path), "award_records", job)
    assert_rows_equal(
        awards.monthly_totals(spark, target), [("2020-01", None, 7, 35.0)]
    )
    assert len(queries) == 3 and spark.conf.getAll == original_conf
    assert (
        "rocksdbPutCount"
        in queries[-1].lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_ledger_is_compacted_and_reads_prune_buckets(spark, tmp_path):
    for batch in range(4):
        batch_df = make_df(
            spark, "key string, batch int", [(key, batch // 2) for key in "abcdefgh"]
        )
        ledger.append(batch_df, str(tmp_path), "key", buckets=4, compact_every=3)
    assert len(VersionedFolder(spark, str(tmp_path)).live()) == 1

    # Corrupt the files that don't contain the key, so the lookup fails if it reads any of them.
    files = tmp_path.rglob("*.parquet")
    unrelated_files = [
        file for file in files if "a" not in pq.read_table(file)["key"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_text("made-up damage")
    matched_df = ledger.read_rows_by_key(
        make_df(spark, "key string", [("a",)]), str(tmp_path)
    )
    assert unrelated_files and sorted(matched_df.collect()) == [("a", 0), ("a", 1)]


def test_holder_upsert_keeps_name_that_sorts_first(spark, replay):
    batches = [("Zélia", "Bia"), ("ana", ""), ("Álvaro", "Caio")]
    target = replay(
        awards.maintain_holders,
        "award_records",
        *(
            [make_award(idbolsa="1", bolsista=a), make_award(idbolsa="", bolsista=b)]
            for a, b in batches
        ),
    )
    assert_rows_equal(read_upserted(spark, target), [("1", "Álvaro"), ("", "Bia")])


def test_stale_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, replay
):
    def make_change(change_id, record_id, minute, withdrawn=None):
        return (
            change_id,
            make_timestamp(minute),
            make_timestamp(),
            withdrawn,
            record_id,
            "2020",
        )

    target = replay(
        awards.maintain_changed_facts,
        "award_changes",
        [
            make_change(1, "kept", 5),
            make_change(2, "gone", 5, True),
            make_change(3, "back", 5, True),
        ],
        [
            make_change(4, "kept", 1),
            make_change(5, "gone", 1),
            make_change(6, "back", 5),
            make_change(7, None, 9),
        ],
    )
    facts_df = awards.changed_facts(spark, target)
    assert_rows_equal(facts_df.select("id", "change_id"), [("kept", 1), ("back", 6)])


def test_monthly_totals_deduplicate_redelivered_records(spark, replay):
    target = replay(
        awards.maintain_monthly_totals,
        "award_records",
        [
            make_award(),
            make_award(observacao="again"),
            make_award(programa=" p", valortotalprevisto=None),
        ],
        [make_award(), make_award(_id=""), make_award(datadisponibilizacao=None)],
        [make_award(_id=""), make_award(ano="2020.0")],
    )
    expected = [("2020-01", None, 3, 15.0), ("2020-01", "P", 1, None)]
    assert_rows_equal(awards.monthly_totals(spark, target), expected)


def test_page_progress_uses_latest_responses(spark, replay):
    target = replay(
        extraction.track_pages,
        "datastore_pages",
        [
            page(1, 9, 2, total=11),
            page(2, 5, 4),
            page(3, 0, 3, minute=9),
            page(4, 2, 1, of="s"),
        ],
        [
            page(5, 2, 3, total=12),
            page(6, 5, 4, status=500),
            page(7, 0, 9),
            page(2, 5, 4),
        ],
    )
    expected = [("r", 6, 3, 1, 7, 5, 12), ("s", 1, 1, 0, 1, 0, None)]
    assert_rows_equal(read_upserted(spark, target), expected)


def test_late_arriving_response_can_flag_window_as_outage(spark, replay):
    def make_responses(minute, status, count):
        return [(0, "path", make_timestamp(minute), status)] * count

    target = replay(
        extraction.watch_errors,
        "endpoint_responses",
        make_responses(0, 200, 15)
        + make_responses(14, None, 4)
        + make_responses(6000, 200, 1),
        make_responses(15, 400, 1),
    )
    windows_df = read_upserted(spark, target).select(
        "window_start", "requests", "errors", "outage"
    )
    assert_rows_equal(
        windows_df,
        [
            (make_timestamp(-45), 19, 4, False),
            *((make_timestamp(start), 20, 5, True) for start in (-30, -15, 0)),
            (make_timestamp(15), 1, 1, False),
            *(
                (make_timestamp(start), 1, 0, False)
                for start in (5955, 5970, 5985, 6000)
            ),
        ],
    )
