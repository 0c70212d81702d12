"""Tests that the JSON UDFs never materialize a whole batch as Python objects."""

import json
import tracemalloc

import pyarrow as pa
import pytest

from grantlake.functions.json_records import _flat_records, _parse_page_records_udf

RECORDS = [{"n": number, "name": f"name {number}"} for number in range(100)]


@pytest.mark.parametrize(
    ("convert", "document"),
    [
        (_parse_page_records_udf, {"result": {"records": RECORDS}}),
        (_flat_records, RECORDS),
    ],
)
def test_peak_memory_does_not_scale_with_batch_size(convert, document):
    expected_cells = [
        [("n", str(record["n"])), ("name", record["name"])] for record in RECORDS
    ]

    def measure_peak_memory(batch_size):
        batch = pa.array([json.dumps(document)] * batch_size)
        converted_count = 0
        tracemalloc.start()
        try:
            for records in convert(iter([batch])):
                assert records[-1].as_py() == expected_cells
                converted_count += len(records)
            assert converted_count == batch_size
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_peak = measure_peak_memory(100)
    assert measure_peak_memory(600) < 2 * baseline_peak
