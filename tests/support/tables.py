"""Helpers for writing input tables, reading them without Spark, and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from grantlake.crosscheck import build_duckdb_sql
from grantlake.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(minutes=0):
    return datetime(2026, 1, 5) + timedelta(minutes=minutes)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    fields = [column.split() for column in schema.split(", ")]
    names = [name for name, _ in fields]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in fields)
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to `folder` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_release_rows(data_dir):
    """Return the valid award rows, with column types cast by DuckDB."""
    return run_sql(build_duckdb_sql("releases"), data_dir).to_pylist()


def collect_tuples(table):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual, expected):
    """Assert that rows match the expected tuples, ignoring order and floating-point summation error."""
    actual = sorted(collect_tuples(actual), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the result of running `sql` in DuckDB."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    got, wanted = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert got == wanted, f"{got} != {wanted}"
    assert_rows_equal(actual, collect_tuples(expected))


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
