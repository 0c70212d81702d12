"""Reference parsers for individual CSV and JSON downloads, using Python's standard library."""

import csv
import io
import json
import re
import string
from collections import Counter, defaultdict

WHITESPACE = " \t\r\n"
CHARSETS = {
    "utf8": "utf-8",
    "iso88591": "iso-8859-1",
    "latin1": "iso-8859-1",
    "windows1252": "windows-1252",
    "cp1252": "windows-1252",
    "utf16": "utf-16",
}


def group_rows(rows, key, *order_by):
    """Group rows by the `key` column, sorting each group by the `order_by` columns."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: [row[name] for name in order_by]):
        groups[row[key]].append(row)
    return groups


def get_latest_by_key(rows, key, *order_by):
    return {
        value: group[-1] for value, group in group_rows(rows, key, *order_by).items()
    }


def is_missing(cell):
    return cell is None or cell.strip(WHITESPACE).lower() in ("", "null")


def detect_file_format(payload):
    content_type = (payload["content_type"] or "").lower()
    if (
        payload["status"] is None
        or payload["status"] >= 400
        or "text/html" in content_type
    ):
        return None
    return (
        "json" if "json" in content_type or payload["url"].endswith(".json") else "csv"
    )


def charset(payload):
    return CHARSETS.get(re.sub("[-_]", "", (payload["encoding"] or "utf8").lower()))


def decode(content, encoding):
    if encoding == "utf-16":
        encoding = (
            "utf-16-be" if (content or b"").startswith(b"\xfe\xff") else "utf-16-le"
        )
    return (content or b"").decode(encoding, "replace").removeprefix("\ufeff")


def parse_csv_records(text, delimiter=","):
    reader = csv.reader(
        io.StringIO(text, newline=""), delimiter=delimiter or "\U0010ffff"
    )
    return [record for record in reader if record]


def detect_delimiter(text):
    scores = {}
    for delimiter in ",;\t|":
        records = parse_csv_records(text, delimiter)
        if records and len(records[0]) > 1:
            scores[delimiter] = sum(
                len(record) == len(records[0]) for record in records
            )
    if scores:
        return max(scores, key=scores.get), "candidate"
    first_line = next(
        (line for line in re.split("[\r\n]", text) if line.strip(WHITESPACE)), ""
    )
    char_counts = Counter(
        char for char in first_line if char in set(string.punctuation) - set("'\"_-.")
    )
    return (
        (max(sorted(char_counts), key=char_counts.get), "sniffed")
        if char_counts
        else (None, "single")
    )


def parse_csv_table(text, delimiter=","):
    """Return the header and records, padding short records and dropping those with extra fields."""
    header, *records = parse_csv_records(text, delimiter) or [[]]
    return header, [
        r + [""] * (len(header) - len(r)) for r in records if len(r) <= len(header)
    ]


def parse_json(text):
    """Parse JSON, keeping each number's original literal as bytes. Return None for invalid JSON."""
    try:
        return json.loads(text or "", parse_int=str.encode, parse_float=str.encode)
    except ValueError:
        return None


def render_json_cell(value):
    if value is None or isinstance(value, str):
        return value
    tagged_json = json.dumps(
        value,
        ensure_ascii=False,
        separators=(",", ":"),
        default=lambda n: f"<{n.decode()}>",
    )
    return re.sub('"<([^>]*)>"', r"\1", tagged_json)


def parse_json_records(text):
    """Flatten a JSON array or a single object into records. Return None for any other input."""

    def flatten(value, path):
        if not isinstance(value, dict):
            return [(".".join(path), render_json_cell(value))] if path else []
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten(child, [*path, key])
        ]

    document = parse_json(text)
    document = [document] if isinstance(document, dict) else document
    return (
        [dict(flatten(record, [])) for record in document]
        if isinstance(document, list)
        else None
    )


def records_to_table(records):
    header = list(dict.fromkeys(key for record in records for key in record))
    return header, [[record.get(name) for name in header] for record in records]


def parse_download(payload):
    """Return a download's header and rows, or None if it cannot be parsed."""
    if payload and detect_file_format(payload) == "json":
        records = parse_json_records(decode(payload["content"], "utf-8"))
        return None if records is None else records_to_table(records)
    if payload and detect_file_format(payload) == "csv" and charset(payload):
        text = decode(payload["content"], charset(payload))
        header, rows = parse_csv_table(text, detect_delimiter(text)[0])
        return (header, rows) if header else None
    return None
