"""Test loading and comparing landed files against single-file reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, concat_ws

from grantlake.crosscheck import build_duckdb_sql
from grantlake.models.bronze import DATA_TYPES
from grantlake.plans import load, statistics
from grantlake.quality import landed_files
from grantlake.sinks.landed_tables import (
    LandedTables,
    resolve_sql_names,
    run_warehouse_sql,
)
from grantlake.sinks.landing import safe_folder_name
from grantlake.sinks.versions import VersionedFolder
from grantlake.sources.landed import read_landed_folder
from tests.support import plain_files, plain_portal
from tests.support.plain_files import (
    WHITESPACE,
    parse_csv_records,
    parse_csv_table,
    group_rows,
    is_missing,
)
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    make_timestamp,
    read_rows,
    run_sql,
    collect_tuples,
    write_tables,
)

TYPE_PATTERNS = {
    "integer": r"[+-]?\d+",
    "number": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d",
    "boolean": "(?i)true|false",
    "text": "(?s).*",
}


@pytest.fixture
def versions(data_dir):
    return group_rows(
        read_rows(data_dir, "landed_files"), "slug", "written_at", "file_id"
    )


@pytest.fixture
def tables(warehouse):
    return LandedTables(warehouse)


def make_landed_files_df(spark, **contents):
    files = [
        (n, slug, make_timestamp(), text)
        for n, (slug, text) in enumerate(contents.items())
    ]
    return make_df(spark, "landed_files", files)


def matches_type(value, data_type):
    if not re.fullmatch(TYPE_PATTERNS[data_type], value, re.ASCII):
        return False
    if data_type in ("date", "timestamp"):
        try:
            datetime.fromisoformat(value)
        except ValueError:
            return False
    return data_type != "integer" or -(2**63) <= int(value) < 2**63


def values(rows, col_idx):
    return [
        row[col_idx].strip(WHITESPACE) for row in rows if not is_missing(row[col_idx])
    ]


def infer_type(cells):
    return next(
        dtype
        for dtype in DATA_TYPES
        if all(matches_type(cell, dtype) for cell in cells)
    )


def get_first_positions(header):
    return {name: header.index(name) for name in header}


def expected_column_descriptions(tables):
    expected = []
    for slug, (header, rows) in tables.items():
        for col_idx, name in enumerate(header):
            cells = values(rows, col_idx)
            dtype = infer_type(cells)
            total = (
                sum(map(float, cells))
                if cells and dtype in ("integer", "number")
                else None
            )
            expected.append(
                (
                    slug,
                    col_idx + 1,
                    name,
                    dtype,
                    len(rows),
                    len(rows) - len(cells),
                    total,
                )
            )
    return expected


def test_bronze_load(spark, data_dir, versions):
    tables = {
        slug: parse_csv_table(files[-1]["content"]) for slug, files in versions.items()
    }
    assert_rows_equal(
        load.bronze_load(spark, data_dir), expected_column_descriptions(tables)
    )


def test_portal_bronze_load(spark, data_dir):
    outcomes, extracted = plain_portal.expected_extraction(data_dir)
    failed = {dataset for dataset, _, _, outcome, *_ in outcomes if outcome == "failed"}
    keys_df = make_df(
        spark,
        "dataset string, slug string",
        [k for k in extracted if k[0] not in failed],
    )
    names_df = keys_df.select(
        "*", concat_ws("/", *(safe_folder_name(col(c)) for c in keys_df.columns))
    )
    tables = {}
    for dataset, slug, name in collect_tuples(names_df):
        header, rows = extracted[dataset, slug]
        tables[name] = header or [""], [row or [""] for row in rows]
    assert_rows_equal(
        load.portal_bronze_load(spark, data_dir), expected_column_descriptions(tables)
    )


def test_multipart_table_infers_types_across_all_parts(spark, tables):
    texts = ["a,b,c\n1,1,\n", "a,b,c\n2.5,true,\n", "a,b,c\n,,2020-01-31\n"]
    parts_df = make_df(
        spark,
        "landed_files",
        [(n, "t", make_timestamp(), text) for n, text in enumerate(texts)],
    )
    load.full_refresh_from_parts(tables, parts_df.withColumn("part", -col("file_id")))
    expected = [(1.0, "1", None), (2.5, "true", None), (None, None, date(2020, 1, 31))]
    assert_rows_equal(tables.table("t"), expected)
    numbers_df = tables.cells().filter("column_no = 1").select("row_no", "number_value")
    assert_rows_equal(numbers_df, [(1, None), (2, 2.5), (3, 1.0)])


def test_bronze_seed_tables(spark, data_dir, versions):
    parsers = [int, float, date.fromisoformat, datetime.fromisoformat]
    parsers.append(lambda flag: flag.lower() == "true")
    expected = []
    for slug, files in versions.items():
        header, rows = parse_csv_table(files[-1]["content"])
        for col_idx, name in enumerate(header):
            dtype = infer_type(values(rows, col_idx))
            for row_no, row in enumerate(rows, 1):
                typed_values = dict.fromkeys(DATA_TYPES)
                if not is_missing(cell := row[col_idx]):
                    parse = dict(zip(DATA_TYPES, parsers)).get(dtype)
                    typed_values[dtype] = (
                        parse(cell.strip(WHITESPACE)) if parse else cell
                    )
                expected.append(
                    (slug, row_no, col_idx + 1, name, dtype, *typed_values.values())
                )
    assert_rows_equal(load.bronze_seed_tables(spark, data_dir), expected)


def test_large_file_infers_types_and_numbers_rows_across_chunks(spark, tables):
    lines = [f"{n},{n}" + ",too long" * (n % 1000 == 1) for n in range(7000)]
    load.full_refresh(
        tables, make_landed_files_df(spark, big="\n".join(["a,b", *lines, "7000,x"]))
    )
    assert tables.table("big").dtypes == [("a", "bigint"), ("b", "string")]
    numbers_df = (
        tables.cells().filter("column_no = 1").select("row_no", "integer_value")
    )
    assert_rows_equal(
        numbers_df, list(enumerate((n for n in range(7001) if n % 1000 != 1), 1))
    )


def test_each_slug_is_queryable_with_unique_sql_name_and_own_schema(
    spark, warehouse, tables
):
    special_slug = "it's ${a}\\🎓"
    files = {
        "my-file": "n,N,,a.b`c\n1,x,true,2.5\n",
        "a_b": "n\n",
        "a-b": "n\n3\n",
        special_slug: "n\n4\n",
    }
    load.full_refresh(tables, make_landed_files_df(spark, **files))
    sql_names = dict(
        collect_tuples(resolve_sql_names(warehouse).select("slug", "sql_name"))
    )
    assert (sql_names["my-file"], sql_names["a_b"], len(set(sql_names.values()))) == (
        "my_file",
        "a_b",
        4,
    )

    def query_table(slug):
        return run_warehouse_sql(
            warehouse, f"SELECT * FROM {warehouse.prefix}bronze.{sql_names[slug]}"
        )

    assert query_table("my-file").columns == ["n", "N_2", "_3", "a.b`c"]
    assert [collect_tuples(query_table(slug)) for slug in files] == [
        [(1, "x", True, 2.5)],
        [],
        [(3,)],
        [(4,)],
    ]
    load.full_refresh(
        tables, make_landed_files_df(spark, **{"my-file": "day\n2020-01-31\n"})
    )
    assert_rows_equal(query_table("my-file"), [(date(2020, 1, 31),)])


def test_reload_commits_once_without_rewriting_other_tables(spark, tables, monkeypatch):
    load.full_refresh(
        tables, make_landed_files_df(spark, kept="a\n1\n", changed="a\n2\n")
    )
    files = tables.table("kept").inputFiles()
    original_commit = VersionedFolder.commit
    commits = []
    monkeypatch.setattr(
        VersionedFolder, "commit", lambda *args: commits.append(original_commit(*args))
    )
    load.reload(tables, make_landed_files_df(spark, changed="a\n3\n"))
    assert (len(commits), tables.table("kept").inputFiles()) == (1, files)
    assert_rows_equal(
        tables.cells().select("slug", "integer_value"), [("kept", 1), ("changed", 3)]
    )
    assert_rows_equal(
        tables.describe().select("slug", "numeric_sum"),
        [("kept", 1.0), ("changed", 3.0)],
    )


def test_endpoint_refresh(spark, data_dir):
    contents = {
        row["payload_id"]: row["content"]
        for row in read_rows(data_dir, "file_payloads")
    }
    documents = [
        (name, body)
        for (name, _), body in plain_portal.expected_endpoint_bodies(data_dir).items()
    ]
    for source in run_sql(build_duckdb_sql("endpoint_fallback"), data_dir).to_pylist():
        if source["name"] and source["payload_id"] is not None:
            text = plain_files.decode(contents[source["payload_id"]], "utf-8")
            documents.append((source["name"], text))
    records_by_name = defaultdict(list)
    for name, text in documents:
        records_by_name[name] += plain_files.parse_json_records(text) or []
    tables = {
        name: plain_files.records_to_table(records)
        for name, records in records_by_name.items()
    }
    expected = [
        (name, *stats) for name, _, *stats in expected_column_descriptions(tables)
    ]
    assert_rows_equal(statistics.endpoint_refresh(spark, data_dir), expected)


def test_fallbacks_are_read_from_local_files(spark, tmp_path):
    (tmp_path / "local files" / "mock").mkdir(parents=True)
    (tmp_path / "local files" / "mock" / "a é.json").write_text('[{"n": 1}, {"n": 2}]')
    input_dir = write_tables(
        tmp_path / "data",
        endpoint_sources=[
            (1, "A", "dead", "./mock/a é.json"),
            (2, "A", "live", "mock/a é.json"),
            (3, "B", None, "live"),
        ],
        file_payloads=[(1, "live", make_timestamp(), 200, None, None, b'{"n": 10}')],
    )
    stats_df = statistics.endpoint_refresh(
        spark, input_dir, fallback_dir=str(tmp_path / "local files")
    )
    assert_rows_equal(stats_df, [("A", "n", "integer", 3, 0, 13.0)])


def test_bronze_reload(spark, data_dir, versions, warehouse):
    expected, row_counts = [], {}
    for slug, files in versions.items():
        schema = None
        for file in files:
            header, rows = parse_csv_table(file["content"])
            columns = {
                name: values(rows, col_idx)
                for name, col_idx in get_first_positions(header).items()
            }
            if schema is None:
                outcome, schema = "created", {
                    name: infer_type(c) for name, c in columns.items()
                }
            elif columns.keys() - schema.keys():
                outcome = "unknown_column"
            elif all(
                matches_type(cell, schema[name])
                for name in columns
                for cell in columns[name]
            ):
                outcome = "reloaded"
            else:
                outcome = "bad_value"
            if outcome in ("created", "reloaded"):
                row_counts[slug] = len(rows)
            expected.append(
                (file["file_id"], slug, outcome, len(rows), row_counts[slug])
            )

    assert_rows_equal(load.bronze_reload(spark, data_dir, warehouse), expected)
    stored_counts_df = (
        LandedTables(warehouse).cells().filter("column_no = 1").groupBy("slug").count()
    )
    assert_rows_equal(
        stored_counts_df, [(slug, count) for slug, count in row_counts.items() if count]
    )


def test_reload_preserves_existing_schemas(spark, tables, tmp_path):
    (tmp_path / "schools.csv").write_text("code,opened,public\n007,2020-02-29,TRUE\n")
    (tmp_path / "towns.csv").write_text("\ufeffcode,area\n1,2.5\n", encoding="utf-8")
    load.full_refresh(tables, read_landed_folder(spark, str(tmp_path)))

    new_files = [
        (1, "schools", make_timestamp(), "opened,code\n2021-01-01, 8\n"),
        (2, "towns", make_timestamp(), "code,area\n1.5,2\n2,3\n"),
        (3, "new", make_timestamp(), "name\nNA\n"),
    ]
    outcomes_df = load.reload(tables, make_df(spark, "landed_files", new_files))

    assert_rows_equal(
        outcomes_df.select("slug", "outcome", "table_rows"),
        [("schools", "reloaded", 1), ("towns", "bad_value", 1), ("new", "created", 1)],
    )
    schools_df = tables.table("schools")
    assert schools_df.dtypes == [
        ("code", "bigint"),
        ("opened", "date"),
        ("public", "boolean"),
    ]
    assert_rows_equal(schools_df, [(8, date(2021, 1, 1), None)])
    assert_rows_equal(tables.table("towns").select("code", "area"), [(1, 2.5)])


def test_landed_schema_drift(spark, data_dir, versions):
    expected = []
    for slug, files in versions.items():
        for before, after in pairwise(files):
            old, new = (
                {
                    name: col_idx + 1
                    for name, col_idx in get_first_positions(
                        parse_csv_table(f["content"])[0]
                    ).items()
                }
                for f in (before, after)
            )
            for name in {name for name, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if name not in old
                    else "moved" if name in new else "removed"
                )
                positions = old.get(name), new.get(name)
                expected.append((after["file_id"], slug, name, change, *positions))
    assert_rows_equal(landed_files.landed_schema_drift(spark, data_dir), expected)


def test_landed_type_drift(spark, data_dir, versions):
    def infer_schema(file):
        header, rows = parse_csv_table(file["content"])
        columns = {
            name: values(rows, col_idx)
            for name, col_idx in get_first_positions(header).items()
        }
        return {name: infer_type(cells) for name, cells in columns.items() if cells}

    expected = []
    for slug, files in versions.items():
        for before, after in pairwise(files):
            old, new = infer_schema(before), infer_schema(after)
            changed = [
                name for name in old.keys() & new.keys() if old[name] != new[name]
            ]
            expected += [
                (after["file_id"], slug, name, old[name], new[name]) for name in changed
            ]
    assert_rows_equal(landed_files.landed_type_drift(spark, data_dir), expected)


def test_landed_version_diff(spark, data_dir, versions):
    expected = []
    for slug, files in versions.items():
        for before, after in pairwise(files):
            tables = parse_csv_table(before["content"]), parse_csv_table(
                after["content"]
            )
            common_columns = set(tables[0][0]) & set(tables[1][0])
            old, new = (
                Counter(
                    tuple(row[header.index(name)] for name in common_columns)
                    for row in rows
                )
                for header, rows in tables
            )
            unchanged = (old & new).total() if common_columns else 0
            pair = after["file_id"], slug, before["file_id"]
            expected.append(
                (
                    *pair,
                    len(common_columns),
                    unchanged,
                    new.total() - unchanged,
                    old.total() - unchanged,
                )
            )
    assert_rows_equal(landed_files.landed_version_diff(spark, data_dir), expected)


def test_similar_landed_files_matches_brute_force_jaccard(spark, data_dir, versions):
    row_sets = {
        slug: set(map(tuple, parse_csv_records(files[-1]["content"])[1:]))
        for slug, files in versions.items()
    }
    expected = [
        (a, b, len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b]))
        for a, b in combinations(sorted(filter(row_sets.get, row_sets)), 2)
        if 5 * len(row_sets[a] & row_sets[b]) >= 3 * len(row_sets[a] | row_sets[b])
    ]
    assert_rows_equal(landed_files.similar_landed_files(spark, data_dir), expected)
