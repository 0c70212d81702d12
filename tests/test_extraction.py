"""Tests that parallel portal extraction matches a sequential reference implementation."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from grantlake.crosscheck import build_duckdb_sql
from grantlake.plans import extract, recrawl, refresh, report, seeds, statistics
from grantlake.sinks import landing
from grantlake.sinks.csv_files import read_csv
from grantlake.sinks.versions import VersionedFolder
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources import envelopes, pages
from grantlake.sources.endpoints import expand_templates
from grantlake.sources.tables import AWARD_COLUMNS, read_table
from tests.support import plain_files, plain_portal
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_timestamp,
    read_rows,
    run_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    return warehouse, refresh.medallion_refresh(spark, data_dir, warehouse)


def get_current_version_dir(spark, path):
    return Path(
        VersionedFolder(spark, str(path)).current().location.removeprefix("file:")
    )


def read_landed_parts(output_dir):
    parts = sorted(Path(str(output_dir).removeprefix("file:")).glob("part-*"))
    return [plain_files.parse_csv_table(part.read_bytes().decode()) for part in parts]


def assert_landed(output_dir, header, rows):
    """Assert that each part file has the header and that, sorted by name, they hold all rows in order."""
    parts = read_landed_parts(output_dir)
    assert {tuple(part_header) for part_header, _ in parts} == {tuple(header or [""])}
    expected_rows = [[cell or "" for cell in row or [""]] for row in rows]
    assert [row for _, part_rows in parts for row in part_rows] == expected_rows


def missing_to_none(cell):
    return None if plain_files.is_missing(cell) else cell


def make_success_response(**result):
    return json.dumps({"success": True, "result": result})


def make_catalog_response(response_id, *resource_ids, minute=0):
    resources = [
        {"id": resource_id, "datastore_active": True} for resource_id in resource_ids
    ]
    return (
        response_id,
        "d",
        make_timestamp(minute),
        200,
        make_success_response(resources=resources),
    )


def test_union_pages(spark, data_dir):
    expected = []
    for resource, records in plain_portal.read_paged_records(data_dir).items():
        header, rows = plain_files.records_to_table(records or [])
        for row_no, row in enumerate(rows, 1):
            expected += [
                (resource, row_no, name, cell) for name, cell in zip(header, row)
            ]
    assert_rows_equal(pages.union_pages(spark, data_dir), expected)


def test_outcome_is_recorded_for_every_resource(spark, data_dir, refreshed):
    version_dir = get_current_version_dir(
        spark, refreshed[0].path(extract.PORTAL_LANDING)
    )
    assert_rows_equal(
        spark.read.parquet(f"{version_dir}/outcomes"),
        plain_portal.expected_extraction(data_dir)[0],
    )


def test_landed_files_contain_all_cells(spark, data_dir, refreshed):
    files_dir = (
        get_current_version_dir(spark, refreshed[0].path(extract.PORTAL_LANDING))
        / "files"
    )
    tables = plain_portal.expected_extraction(data_dir)[1]
    names_df = make_df(spark, "dataset string, slug string", list(tables))
    dir_names_df = names_df.select(
        "*", *(landing.safe_folder_name(col(name)) for name in names_df.columns)
    )

    assert len(list(files_dir.glob("*/*/*"))) == len(tables)
    for dataset, slug, dataset_dir, slug_dir in collect_tuples(dir_names_df):
        (output_dir,) = files_dir.glob(f"*/slug={slug_dir}/dataset={dataset_dir}")
        assert_landed(output_dir, *tables[dataset, slug])


def test_dry_run_matches_extraction_outcomes(spark, data_dir):
    planned_df = extract.source_fallback(spark, data_dir).select(
        *extract.OUTCOME_COLUMNS
    )
    assert_rows_equal(planned_df, plain_portal.expected_extraction(data_dir)[0])


def test_seed_files_contain_all_cells_in_source_order(spark, data_dir):
    expected = [
        (*output_key, row_no, name, cell)
        for output_key, (header, rows) in plain_portal.expected_extraction(data_dir)[
            1
        ].items()
        for row_no, row in enumerate(rows, 1)
        for name, cell in zip(header, row)
        if cell
    ]
    assert_rows_equal(seeds.portal_seed_files(spark, data_dir), expected)


def test_each_recrawl_run_uses_only_its_own_responses(spark, data_dir, warehouse):
    pages = read_rows(data_dir, "datastore_pages")
    payloads = read_rows(data_dir, "file_payloads")
    catalog_responses = read_rows(data_dir, "catalog_responses")
    expected, expected_tables = {}, {}
    for runs in plain_files.group_rows(
        catalog_responses, "dataset_id", "fetched_at", "response_id"
    ).values():
        for run, run_end in zip(
            runs, [next_run["fetched_at"] for next_run in runs[1:]] + [datetime.max]
        ):
            run_responses = (
                [
                    response
                    for response in log
                    if run["fetched_at"] <= response["fetched_at"] < run_end
                ]
                for log in (pages, payloads)
            )
            outcomes, tables = plain_portal.extract_from_responses(
                [run], *run_responses
            )
            expected_tables |= tables
            for dataset, _, slug, outcome, row_count, is_written in outcomes:
                if is_written:
                    is_stale = run is not runs[-1]
                    expected[dataset, slug] = (
                        run["response_id"],
                        outcome,
                        row_count,
                        is_stale,
                    )

    result_df = recrawl.portal_recrawl(spark, data_dir, warehouse)
    assert_rows_equal(
        result_df, [(*file_key, *metadata) for file_key, metadata in expected.items()]
    )
    for file in recrawl.landed_files(
        spark, warehouse.path(recrawl.RECRAWL_LANDING)
    ).collect():
        assert_landed(file.path, *expected_tables[file.dataset_id, file.slug])


def test_newer_recrawl_upserts_fetched_resources_and_retains_others(
    spark, warehouse, tmp_path
):
    def run_recrawl(run_no, *resource_ids):
        body = make_success_response(records=[{"crawl": run_no}] * run_no, total=run_no)
        tables = {
            "catalog_responses": [
                make_catalog_response(run_no, *resource_ids, minute=run_no)
            ],
            "datastore_pages": [
                (ord(rid), rid, 0, make_timestamp(run_no), 200, body)
                for rid in resource_ids
            ],
        }
        input_dir = write_tables(tmp_path / str(run_no), **tables)
        return recrawl.portal_recrawl(spark, input_dir, warehouse)

    run_recrawl(1, "a", "b")
    expected = [
        ("d", "a", 1, "datastore", 1, True),
        ("d", "b", 3, "datastore", 3, False),
    ]
    assert_rows_equal(run_recrawl(3, "b"), expected)
    assert_rows_equal(run_recrawl(2, "b"), expected)


def test_datasets_with_rejected_catalogs_are_reported(spark, data_dir, refreshed):
    responses = read_rows(data_dir, "catalog_responses")
    latest_responses = plain_files.get_latest_by_key(
        responses, "dataset_id", "fetched_at", "response_id"
    )
    expected = [
        (key,)
        for key, row in latest_responses.items()
        if plain_portal.parse_successful_result(row) is None
    ]
    rejected_df = extract.read_rejected_catalogs(
        spark, refreshed[0].path(extract.PORTAL_LANDING)
    )
    assert_rows_equal(rejected_df.select("dataset_id"), expected)


def test_refresh_builds_star_schema_from_complete_datasets(
    data_dir, refreshed, tmp_path
):
    outcomes, tables = plain_portal.expected_extraction(data_dir)
    failed_datasets = {
        dataset for dataset, _, _, outcome, *_ in outcomes if outcome == "failed"
    }
    awards = [
        [missing_to_none(row[header.index(name)]) for name in AWARD_COLUMNS]
        for (dataset, slug), (header, rows) in tables.items()
        if slug == refresh.AWARDS_SLUG
        and dataset not in failed_datasets
        and {*AWARD_COLUMNS} <= {*header}
        for row in rows
    ]
    reference_dir = write_tables(tmp_path, award_records=awards)
    expected_counts = run_sql(build_duckdb_sql("warehouse_build"), reference_dir)
    assert_rows_equal(
        refreshed[1], collect_tuples(expected_counts.select(["relation", "row_count"]))
    )
    totals_df = report.run_report(refreshed[0], "star_report")
    assert_matches_sql(totals_df, build_duckdb_sql("star_report"), reference_dir)


def test_awards_from_very_large_page_reach_gold_layer(spark, tmp_path):
    award = dict.fromkeys(AWARD_COLUMNS) | {
        "valortotalprevisto": 5,
        "observacao": "x" * 21_000_000,
    }
    page = (
        1,
        refresh.AWARDS_SLUG,
        0,
        make_timestamp(),
        200,
        make_success_response(records=[award], total=1),
    )
    catalog = make_catalog_response(1, refresh.AWARDS_SLUG)
    input_dir = write_tables(
        tmp_path, catalog_responses=[catalog], datastore_pages=[page]
    )
    assert_rows_equal(
        report.portal_warehouse_report(spark, input_dir),
        [(None, None, None, 1, 0, 5.0)],
    )


def test_large_source_part_files_are_independent_of_partition_count(
    spark, partitions, tmp_path
):
    bodies = [
        make_success_response(records=[{"n": n, "ab"[n // 50]: "x"}], total=100)
        for n in range(100)
    ]
    page_rows = [
        (-n, "big", n, make_timestamp(), 200, body) for n, body in enumerate(bodies)
    ]
    portal_dfs = (
        make_df(spark, "catalog_responses", [make_catalog_response(1, "big")]),
        make_df(spark, "datastore_pages", page_rows),
        make_df(spark, "file_payloads", []),
    )
    output_dir = f"{tmp_path}/current/dataset=d/slug=big.csv"
    parts_by_run = []
    for num_partitions in (3, 40):
        partitions(num_partitions)
        delivery_df = seeds.deliver_seeds(*portal_dfs, str(tmp_path), part_bytes=1000)
        assert_rows_equal(delivery_df, [("d", "big", 100, output_dir)])
        parts_by_run.append(read_landed_parts(output_dir))

    assert parts_by_run[0] == parts_by_run[1] and len(parts_by_run[0]) >= 7
    assert max(len(rows) for _, rows in parts_by_run[0]) * len(bodies[0]) <= 1000
    rows = [[str(n), "x" * (n < 50), "x" * (n >= 50)] for n in range(100)]
    assert_landed(output_dir, ["n", "a", "b"], rows)
    assert read_csv(spark, output_dir).filter("b = 'x'").count() == 50
    numbers_df = seeds.read_delivered_cells(delivery_df, str(tmp_path)).filter(
        "column_name = 'n'"
    )
    assert_rows_equal(
        numbers_df.select("row_no", "cell"), [(n + 1, str(n)) for n in range(100)]
    )


def test_endpoint_outputs_are_replaced_on_rerun(spark, tmp_path):
    response_rows = [
        (1, "p", make_timestamp(), 200, '[{"a": 1.50}]'),
        (2, "q", make_timestamp(), 200, '{"b": {"c": 2}}'),
    ]
    responses_df = make_df(spark, "endpoint_responses", response_rows)
    for name in ("old", "new"):
        requests_df = make_df(
            spark, "name string, path string", [(name, "p"), (name, "q")]
        )
        statistics.extract_endpoints(requests_df, responses_df, str(tmp_path))

    (output_dir,) = get_current_version_dir(spark, tmp_path).glob("name=*")
    assert output_dir.name == "name=new"
    assert_landed(output_dir, ["a", "b.c"], [["1.50", ""], ["", "2"]])


def test_template_expansion_is_unchanged_when_places_exceed_broadcast_limit(
    spark, data_dir
):
    table_names = ("endpoint_templates", "federal_states", "municipalities")
    input_dfs = (read_table(spark, data_dir, name) for name in table_names)
    requests_df = expand_templates(*input_dfs, max_broadcast_places=0)
    assert_matches_sql(requests_df, build_duckdb_sql("endpoint_fanout"), data_dir)


def test_envelope_parsing_follows_json_standard(spark):
    cases = {
        '{"success": false, "success": true, "result": {"a": 1, "a": 2}}': "accepted",
        ' {"\\u0073uccess": true, "result": {}}\n': "accepted",
        '{"success": true, "result": {"a": NaN}}': "bad_json",
        '{"success": true, "result": {},}': "bad_json",
        '{"success": true, "result": {}}]': "bad_json",
    }
    for value in ("[" * 20_000 + "]" * 20_000, "9" * 5000, f'{{"{"k" * 60_000}": 1}}'):
        cases[f'{{"success": true, "result": {{"a": {value}}}}}'] = "accepted"
        cases[f'{{"success": true, "result": {{"a": {value},}}}}'] = "bad_json"
    responses_df = make_df(
        spark, "case string, body string, status int", [(c, c, 200) for c in cases]
    )
    assert_rows_equal(
        envelopes.parse_envelopes(responses_df).select("case", "verdict"), cases.items()
    )


def assert_parts_match_files(parts_df, files):
    assert not [path for path in parts_df.inputFiles() if "/_parts/" not in path]
    assert_rows_equal(
        parts_df.select("content"), [(file.read_bytes().decode(),) for file in files]
    )


def test_refresh_reads_awards_without_listing_dataset_directories(spark, refreshed):
    path = refreshed[0].path(extract.PORTAL_LANDING)
    slug = refresh.AWARDS_SLUG
    files = get_current_version_dir(spark, path).glob(
        f"files/status=complete/slug={slug}/*/part-*"
    )
    assert_parts_match_files(extract.read_extracted_files(spark, path, slug), files)


def assert_manifest_matches_files(spark, output_dir):
    files = [file for file in output_dir.glob("*=*/**/*") if file.is_file()]
    manifest_df = spark.read.parquet(f"{output_dir}/_parts")
    assert_rows_equal(
        manifest_df, [(str(file.relative_to(output_dir)),) for file in files]
    )


def write_single_award_portal(output_dir):
    award = dict.fromkeys(AWARD_COLUMNS) | {"valortotalprevisto": 5}
    page = (
        1,
        refresh.AWARDS_SLUG,
        0,
        make_timestamp(),
        200,
        make_success_response(records=[award], total=1),
    )
    catalog = make_catalog_response(1, refresh.AWARDS_SLUG)
    return write_tables(output_dir, catalog_responses=[catalog], datastore_pages=[page])


def test_recrawl_writes_one_file_per_part(spark, warehouse, tmp_path):
    recrawl.portal_recrawl(spark, write_single_award_portal(tmp_path), warehouse)
    version_dir = get_current_version_dir(
        spark, warehouse.path(recrawl.RECRAWL_LANDING)
    )
    assert_manifest_matches_files(spark, version_dir / "files")


def test_load_reads_all_resources_without_listing_directories(spark, refreshed):
    path = refreshed[0].path(extract.PORTAL_LANDING)
    files = get_current_version_dir(spark, path).glob(
        "files/status=complete/*/*/part-*"
    )
    assert_parts_match_files(extract.read_extracted_parts(spark, path), files)


def test_report_ignores_files_not_in_manifest(spark, monkeypatch, tmp_path):
    def extract_and_duplicate_part(spark, data_dir, warehouse):
        extract.portal_extract(spark, data_dir, warehouse)
        (part,) = get_current_version_dir(
            spark, warehouse.path(extract.PORTAL_LANDING)
        ).rglob("part-*.txt")
        part.with_name("copy.txt").write_bytes(part.read_bytes())

    monkeypatch.setattr(refresh, "portal_extract", extract_and_duplicate_part)
    totals_df = report.portal_warehouse_report(
        spark, write_single_award_portal(tmp_path)
    )
    assert_rows_equal(totals_df, [(None, None, None, 1, 0, 5.0)])


def test_extraction_writes_one_file_per_part(spark, refreshed):
    version_dir = get_current_version_dir(
        spark, refreshed[0].path(extract.PORTAL_LANDING)
    )
    assert_manifest_matches_files(spark, version_dir / "files")


def test_endpoint_extraction_writes_one_file_per_part(spark, tmp_path):
    responses_df = make_df(
        spark, "endpoint_responses", [(1, "p", make_timestamp(), 200, '{"a": 1}')]
    )
    requests_df = make_df(
        spark, "name string, path string", [("one", "p"), ("../Two", "p")]
    )
    statistics.extract_endpoints(requests_df, responses_df, str(tmp_path))
    version_dir = get_current_version_dir(spark, tmp_path)
    assert_manifest_matches_files(spark, version_dir)
    assert_rows_equal(
        landing.read_parts(spark, str(version_dir)).select("content"), [("a\n1\n",)] * 2
    )
