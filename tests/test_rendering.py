"""Test that rendering pages and downloads directly to CSV matches writing their parsed cells."""

import json

from pyspark.sql.functions import col

from grantlake.functions import csv
from grantlake.functions.json_records import (
    flatten_records,
    flatten_to_table,
    page_to_csv_lines,
    parse_page_records,
)
from grantlake.operators.records import collect_column_names
from grantlake.sinks.landing import render_csv_lines
from grantlake.sources.downloads import render_download_lines
from grantlake.sources.tables import read_table
from tests.support.tables import assert_rows_equal, make_df, collect_tuples

# Synthetic test data covering edge cases and malformed documents.
VALUES = [
    "",
    " é ",
    'a"b',
    "a,b",
    "a\rb",
    "a\r\n",
    "\0",
    None,
    True,
    1.5,
    [1, "x"],
    {"n": False},
]
DOCUMENTS = [
    json.dumps([{"a": value} for value in VALUES]),
    '[{"b": 1.50, "a": 1e3, "b": -0}, 7, {}, {"c": {"d": null}}]',
    "[{}, null]",
    "[]",
    '{"a": 1}',
    '[{"a": ',
]


def test_page_to_csv_lines_matches_rendering_parsed_records(spark):
    bodies = [f'{{"result": {{"records": {records}}}}}' for records in DOCUMENTS]
    rows = [
        (body, header) for body in bodies for header in ([], ["a"], ["c", "a", "b"])
    ]
    pages_df = spark.createDataFrame(rows, "body string, header array<string>")
    parsed_df = pages_df.withColumn("records", parse_page_records("body"))
    expected_df = parsed_df.select(
        "body", "header", render_csv_lines(col("records"), col("header"))
    )
    assert_rows_equal(
        pages_df.select("*", page_to_csv_lines("body", "header")),
        collect_tuples(expected_df),
    )


def test_flatten_to_table_matches_header_and_lines_of_flattened_records(spark):
    documents_df = make_df(spark, "text string", zip(DOCUMENTS))
    parsed_df = documents_df.withColumn("records", flatten_records("text"))
    header = collect_column_names(col("records"))
    expected_df = parsed_df.select(
        "text", header, render_csv_lines(col("records"), header)
    )
    tables_df = documents_df.withColumn("table", flatten_to_table("text"))
    assert_rows_equal(tables_df.select("text", "table.*"), collect_tuples(expected_df))


def test_to_comma_separated_matches_rendering_parsed_fields(spark):
    records = ["a", " ", ";", ",", "a;b", "1,5;2", '"a;b";c', '""', 'a"b;\tc', "a|b\\c"]
    delimiters = [",", ";", "\t", "|", "\\", None]
    df = make_df(
        spark,
        "record string, mark string",
        [(r, d) for r in records for d in delimiters],
    )
    record, delimiter = col("record"), col("mark")
    expected_df = df.select("*", csv.to_csv_line(csv.fields(record, delimiter)))
    assert_rows_equal(
        df.select("*", csv.to_comma_separated(record, delimiter)),
        collect_tuples(expected_df),
    )


def test_downloads_are_rendered_without_a_map_per_record(spark, data_dir, capsys):
    render_download_lines(read_table(spark, data_dir, "file_payloads")).explain()
    assert "map_keys" not in capsys.readouterr().out
