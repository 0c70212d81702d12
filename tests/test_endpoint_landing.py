"""Tests that work shared by many small responses is done once rather than per response."""

import json

import pytest

from grantlake.functions.json_text import parse
from grantlake.operators.records import layouts
from grantlake.plans import statistics
from grantlake.session import stash
from tests.support.tables import assert_rows_equal, make_df, make_timestamp


def test_parse_reuses_json_decoder(monkeypatch):
    monkeypatch.setattr(
        json.JSONDecoder, "__init__", lambda *_, **__: pytest.fail("built anew")
    )
    assert parse('{"a": 1.50}') == {"a": "1.50"}


def test_header_is_materialized_once_per_endpoint_name(spark, monkeypatch, tmp_path):
    materialized_dfs = []

    def spy_stash(df, **options):
        materialized_dfs.append(stash(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr(statistics, "stash", spy_stash)
    response_rows = [(n, str(n), make_timestamp(), 200, '{"a": 1}') for n in range(20)]
    requests_df = make_df(
        spark, "name string, path string", [("one", str(n)) for n in range(20)]
    )
    responses_df = make_df(spark, "endpoint_responses", response_rows)
    statistics.extract_endpoints(requests_df, responses_df, str(tmp_path))
    assert sum(df.count() for df in materialized_dfs if "header" in df.columns) == 1


def test_batches_with_identical_columns_all_count_towards_size(spark):
    batch_columns = [["b"], ["a", "b"], ["b"], [], ["c", "a"], ["a", "b"], None]
    batches_df = spark.createDataFrame(
        [
            ("s", position, columns, 2, 100)
            for position, columns in enumerate(batch_columns)
        ],
        "source string, position int, names array<string>, row_count int, bytes int",
    )
    assert_rows_equal(layouts(batches_df), [("s", ["b", "a", "c"], 14, 700 + 14 * 3)])
