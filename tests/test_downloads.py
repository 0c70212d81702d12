"""Tests that decoding and parsing of downloads match Python's codecs and parsers."""

import random

import pytest
from pyspark.sql.functions import col, transform

from grantlake.functions import charsets, csv, json_text
from grantlake.functions.json_records import flatten_records
from grantlake.sources import csv_payloads, json_payloads
from tests.support import plain_files as plain
from tests.support.odd_tables import CSV_FRAGMENTS
from tests.support.tables import assert_rows_equal, make_df, read_rows


@pytest.fixture
def csv_downloads(data_dir):
    return [
        row
        for row in read_rows(data_dir, "file_payloads")
        if plain.detect_file_format(row) == "csv"
    ]


@pytest.fixture
def csv_texts(csv_downloads):
    decodable_rows = filter(plain.charset, csv_downloads)
    return {
        row["payload_id"]: plain.decode(row["content"], plain.charset(row))
        for row in decodable_rows
    }


def test_decode_payloads(spark, data_dir, csv_downloads):
    def compute_expected(payload):
        if not (charset := plain.charset(payload)):
            return None, None, None, None
        content = payload["content"] or b""
        text = plain.decode(content, charset)
        is_utf8 = (
            not content.isascii()
            and content.decode(errors="replace").encode() == content
        )
        is_misdeclared = charset in charsets.SINGLE_BYTE_CHARSETS and is_utf8
        return charset, text, text.count("\ufffd"), "\ufffd" in text or is_misdeclared

    assert_rows_equal(
        csv_payloads.decode_payloads(spark, data_dir),
        [
            (payload["payload_id"], *compute_expected(payload))
            for payload in csv_downloads
        ],
    )


def test_delimiter_fallback(spark, data_dir, csv_texts):
    expected = []
    for payload_id, text in csv_texts.items():
        delimiter, method = plain.detect_delimiter(text)
        expected.append(
            (
                payload_id,
                delimiter,
                method,
                len(plain.parse_csv_table(text, delimiter)[0]),
            )
        )
    assert_rows_equal(csv_payloads.delimiter_fallback(spark, data_dir), expected)


def test_csv_text_scan(spark, data_dir, csv_texts):
    expected = []
    for payload_id, text in csv_texts.items():
        header, rows = plain.parse_csv_table(text, plain.detect_delimiter(text)[0])
        for row_no, row in enumerate(rows, 1):
            cells = enumerate(zip(header, row), 1)
            expected += [
                (payload_id, row_no, col_no, name, cell or None)
                for col_no, (name, cell) in cells
            ]
    assert_rows_equal(csv_payloads.csv_text_scan(spark, data_dir), expected)


def test_ragged_records_are_counted_and_quarantined(
    spark, data_dir, csv_texts, warehouse
):
    expected_counts, expected_quarantined = [], []
    for payload_id, text in csv_texts.items():
        header, *rows = plain.parse_csv_records(
            text, plain.detect_delimiter(text)[0]
        ) or [[]]
        long_row_nos = [
            row_no for row_no, row in enumerate(rows, 1) if len(row) > len(header)
        ]
        short_count = sum(len(row) < len(header) for row in rows)
        if header:
            first_long_row_no = min(long_row_nos, default=None)
            expected_counts.append(
                (
                    payload_id,
                    len(rows),
                    len(rows) - len(long_row_nos),
                    short_count,
                    len(long_row_nos),
                    first_long_row_no,
                )
            )
        expected_quarantined += [(payload_id, row_no) for row_no in long_row_nos]

    assert_rows_equal(
        csv_payloads.csv_skip_bad_lines(spark, data_dir, warehouse), expected_counts
    )
    dropped_df = warehouse.read(csv_payloads.DROPPED_RECORDS)
    assert_rows_equal(
        dropped_df.select("payload_id", "record_no"), expected_quarantined
    )


def test_json_flatten_scan(spark, data_dir):
    expected = [
        (row["payload_id"], row_no, name, cell)
        for row in read_rows(data_dir, "file_payloads")
        if plain.detect_file_format(row) == "json"
        for row_no, record in enumerate(
            plain.parse_json_records(row["content"]) or [], 1
        )
        for name, cell in record.items()
        if cell is not None
    ]
    assert_rows_equal(json_payloads.json_flatten_scan(spark, data_dir), expected)


def test_decoding_random_bytes_matches_python(spark):
    # Deliberately corrupted text, built from the boundary bytes of each charset's decoding rules.
    rng = random.Random(0)
    alphabet = bytes.fromhex(
        "00 41 80 81 9f a0 bb bf c2 d8 db dc df e0 ed ef f0 f4 fe ff"
    )
    cases = [
        (bytes(rng.choices(alphabet, k=rng.randrange(9))), charset)
        for charset in ("utf-8", "iso-8859-1", "windows-1252", "utf-16")
        for _ in range(3000)
    ]
    cases += [
        (b"\xfe\xff" + content, charset)
        for content, charset in cases
        if charset == "utf-16"
    ]
    decoded_df = make_df(spark, "content binary, charset string", cases).select(
        "*", charsets.decode(col("content"), col("charset"))
    )
    assert_rows_equal(decoded_df, [(*case, plain.decode(*case)) for case in cases])


def test_parsing_random_csv_matches_python(spark):
    rng = random.Random(0)
    cases = [
        (
            "".join(rng.choices([*CSV_FRAGMENTS, *"\\]^&$"], k=rng.randrange(25))),
            delimiter,
        )
        for delimiter in (None, *",;\t|\\]^&$")
        for _ in range(600)
    ]
    text = col("text")
    delimiter = col("delimiter")
    parsed_df = make_df(spark, "text string, delimiter string", cases).select(
        "*",
        csv.parse_header(text, delimiter),
        transform(
            csv.extract_data_records(text, delimiter),
            lambda r: csv.fields(r, delimiter),
        ),
    )
    expected_tables = (plain.parse_csv_records(*case) or [[]] for case in cases)
    assert_rows_equal(
        parsed_df,
        [(*case, table[0], table[1:]) for case, table in zip(cases, expected_tables)],
    )


def test_large_fields_and_records_do_not_overflow_stack(spark):
    field = 'a ""quoted"",\n' * 100_000
    text = f'x;y\n"{field}";1\n' + ";" * 100_000
    download = {"payload_id": 1, "url": "u", "status": 200, "encoding": "utf-16"}
    payloads_df = make_df(
        spark, "file_payloads", [{**download, "content": text.encode("utf-16")}]
    )
    cells_df = csv_payloads.explode_csv_cells(csv_payloads.parse_csv_files(payloads_df))
    assert_rows_equal(cells_df.select("cell"), [(field.replace('""', '"'),), ("1",)])


def test_flatten_rejects_invalid_json_and_replaces_lone_surrogates(spark):
    cases = {
        '{"a": NaN}': None,
        "[" * 100_000: None,
        '{"a": "\\ud800 \\\\ud800 \\ud83c\\udf93"}': [[("a", "\ufffd \\ud800 🎓")]],
    }
    texts_df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(texts_df.select("text", flatten_records("text")), cases.items())


def test_flatten_handles_any_depth_and_keeps_last_duplicate_key(spark):
    cases = {
        '{"a.b": 1, "a": {"b": 2}, "a.b": 3}': [[("a.b", "3")]],
        "[1, {}]": [None, []],
    }
    for depth in (1200, 20_000):
        array = '[{"k":' * depth + "1.50" + "}]" * depth
        cases['{"a":' * depth + array + "}" * depth] = [
            [(".".join("a" * depth), array)]
        ]
    texts_df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(texts_df.select("text", flatten_records("text")), cases.items())


def test_deeply_nested_json_parses_like_shallow_json():
    rng = random.Random(0)
    tokens = [*"[]{},: x", '"k"', '"k":', "1.0", "null", "[]", '{"k":[2]}']
    nested_array = "[" * 12_000 + "]" * 12_000
    for _ in range(150):
        suffix = "".join(rng.choices(tokens, k=rng.randrange(5))) + rng.choice(
            ["]", "]]", "}]"]
        )
        shallow_result = json_text.parse(f"[0,{suffix}")
        deep_result = json_text.parse(f"[{nested_array},{suffix}")
        assert (deep_result and deep_result[1:]) == (
            shallow_result and shallow_result[1:]
        ), suffix
