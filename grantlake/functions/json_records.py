"""Parse JSON records into string values, preserving the original formatting of numbers."""

import csv
from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, LongType, MapType, StringType

from grantlake.functions.json_text import to_compact_json, parse

_RECORDS_TYPE = ArrayType(MapType(StringType(), StringType()))
_ARROW_RECORDS_TYPE = pa.list_(pa.map_(pa.string(), pa.string()))
_ARROW_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TABLE_TYPE = pa.struct(
    {"header": _ARROW_STRING_LIST_TYPE, "lines": _ARROW_STRING_LIST_TYPE}
)

# Parsed JSON uses many times the memory of its source text, so limit how much is parsed per batch.
_CHARS_PER_BATCH = 1 << 18


def parse_page_records(body: Column | str) -> Column:
    """Parse the records of a validated page into maps keyed by top-level field name."""
    return arrow_udf(_parse_page_records_udf, _RECORDS_TYPE)(body)


def flatten_records(text: Column | str) -> Column:
    """Flatten the records of a JSON array or object into maps keyed by dotted field path.

    Non-object elements become null maps. Returns null for any other kind of document.
    """
    return arrow_udf(_flat_records, _RECORDS_TYPE)(text)


def count_records(text: Column | str) -> Column:
    """Count the records that `flatten_records` would return, without flattening them."""
    return arrow_udf(_count_records_udf, LongType())(text)


def page_to_csv_lines(body: Column | str, header: Column | str) -> Column:
    """Convert a page's records to CSV lines in ``header`` order, without intermediate maps."""
    return arrow_udf(_page_to_csv_lines_udf, from_arrow_type(_ARROW_STRING_LIST_TYPE))(
        body, header
    )


def flatten_to_table(text: Column | str) -> Column:
    """Flatten JSON records into a ``header``, in order of first appearance, and CSV ``lines``."""
    return arrow_udf(_flatten_to_table_udf, from_arrow_type(_ARROW_TABLE_TYPE))(text)


def _parse_page_records_udf(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def format_record(record: dict | None) -> dict | None:
        return record and {key: _format_cell(value) for key, value in record.items()}

    return _convert_batches(
        zip(bodies),
        lambda body: list(map(format_record, _parse_page(body))),
        _ARROW_RECORDS_TYPE,
    )


def _flat_records(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _convert_batches(zip(texts), _flatten_document, _ARROW_RECORDS_TYPE)


def _count_records_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def count_elements(text: str | None) -> int | None:
        elements = _parse_elements(text)
        return None if elements is None else len(elements)

    return _convert_batches(zip(texts), count_elements, pa.int64())


def _page_to_csv_lines_udf(
    pages: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    return _convert_batches(
        pages,
        lambda body, header: _to_csv_lines(_parse_page(body), header.as_py()),
        _ARROW_STRING_LIST_TYPE,
    )


def _flatten_to_table_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def build_table(text: str | None) -> tuple | None:
        if (records := _flatten_document(text)) is None:
            return None
        header = list({name: None for record in records for name in record or ()})
        return header, _to_csv_lines(records, header)

    return _convert_batches(zip(texts), build_table, _ARROW_TABLE_TYPE)


def _convert_batches(
    batches: Iterable[tuple[pa.Array, ...]], convert: Callable, result_type: pa.DataType
) -> Iterator[pa.Array]:
    """Apply ``convert`` to each document in order, yielding the results in small batches.

    The first column of a batch holds the documents. Other columns are passed as Arrow scalars.
    """
    for documents, *extra_columns in batches:
        results, char_count = [], 0
        for document, *args in zip(documents, *extra_columns):
            text = document.as_py()
            results.append(convert(text, *args))
            char_count += len(text or "")
            if char_count >= _CHARS_PER_BATCH:
                yield pa.array(results, result_type)
                results, char_count = [], 0
        if results:
            yield pa.array(results, result_type)


def _parse_page(body: str | None) -> list[dict | None]:
    match parse(body):
        case {"result": {"records": list(records)}}:
            return [record if isinstance(record, dict) else None for record in records]
    return []


def _parse_elements(text: str | None) -> list | None:
    document = parse(text)
    if isinstance(document, dict):
        return [document]
    return document if isinstance(document, list) else None


def _flatten_document(text: str | None) -> list[dict | None] | None:
    elements = _parse_elements(text)
    return elements and [
        _flatten_record(item) if isinstance(item, dict) else None for item in elements
    ]


def _to_csv_lines(records: list[dict | None], header: list[str]) -> list[str]:
    lines = []
    # csv.writer only quotes values containing CR or LF if its line terminator includes both.
    writer = csv.writer(SimpleNamespace(write=lines.append), lineterminator="\r\n")
    for record in records:
        values = map((record or {}).get, header)
        writer.writerow(
            [
                value if isinstance(value, str) else _format_cell(value)
                for value in values
            ]
            or [""]
        )
    return [line.removesuffix("\r\n") for line in lines]


def _flatten_record(record: dict) -> dict[str, str | None]:
    flattened = {}
    path = []
    stack = [iter(record.items())]
    while stack:
        for key, value in stack[-1]:
            if isinstance(value, dict):
                path.append(key)
                stack.append(iter(value.items()))
                break
            flattened[".".join([*path, key]) if path else key] = _format_cell(value)
        else:
            stack.pop()
            del path[-1:]
    return flattened


def _format_cell(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else to_compact_json(value)
