"""Column expressions for parsing and formatting CSV in tables that hold one file per row.

Spark's CSV reader requires the same dialect and header for all input files. These expressions take
the delimiter as a column, so files with different dialects can be parsed in a single scan.

Records end at LF, CRLF or CR, and empty lines are skipped. A field that starts with a quote extends
to its closing quote or to the end of the file, with embedded quotes escaped by doubling. Other
quotes are literal text. With a null delimiter, each record is a single field.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from grantlake.functions.binding import let

# Common delimiters, in order of preference.
DELIMITERS = (",", ";", "\t", "|")

# Candidate delimiters: all punctuation except quotes and characters common in column names.
_DELIMITER_CANDIDATES = [char for char in string.punctuation if char not in "'\"_-."]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^<delimiter>\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:<delimiter>{_FIELD_PATTERN})*+"
_DELIMITED_HEADER_PATTERN = rf"\A[\r\n]*+{_FIELD_PATTERN}<delimiter>"
_TOO_MANY_FIELDS_PATTERN = rf"\A(?:{_FIELD_PATTERN}<delimiter>){{<width>}}+"
_PREFIXED_FIELD_PATTERN = rf"(?:\A\n|<delimiter>)({_FIELD_PATTERN})"

# Used for a null delimiter. Matches an unpaired surrogate, which decoded text never contains.
_NEVER_MATCH_PATTERN = r"\p{Cs}"


def parse_header(text: Column, delimiter: Column) -> Column:
    """Return the fields of the first record, or an empty array if there is none."""
    first_record = regexp_substr(text, _build_pattern(_RECORD_PATTERN, delimiter))
    return coalesce(
        let(first_record, lambda record: fields(record, delimiter)), array()
    )


def extract_data_records(text: Column, delimiter: Column) -> Column:
    """Return the raw records after the header."""
    records = regexp_extract_all(text, _build_pattern(_RECORD_PATTERN, delimiter), 0)
    return F.filter(records, lambda _, index: index > 0)


def extract_records_within_width(
    text: Column, delimiter: Column, max_fields: Column
) -> Column:
    """Return the data records that have at most ``max_fields`` fields."""
    pattern = replace(
        _build_pattern(_TOO_MANY_FIELDS_PATTERN, delimiter),
        lit("<width>"),
        max_fields.cast("string"),
    )

    # Unlike regexp_like, regexp_instr recompiles a non-literal pattern only when it changes.
    def drop_matching_records(exclude_pattern: Column) -> Column:
        records = extract_data_records(text, delimiter)
        return F.filter(
            records, lambda record: regexp_instr(record, exclude_pattern) == 0
        )

    return let(pattern, drop_matching_records)


def fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields and unquote them."""
    unquoted = transform(_extract_raw_fields(record, delimiter), _unquote)
    return when(record.contains('"'), unquoted).otherwise(_split(record, delimiter))


def count_fields(record: Column, delimiter: Column) -> Column:
    """Count a record's fields."""
    raw_fields = _extract_raw_fields(record, delimiter)
    return array_size(
        when(record.contains('"'), raw_fields).otherwise(_split(record, delimiter))
    )


def find_header_delimiters(text: Column) -> Column:
    """Return the `DELIMITERS` that split the header, in order of preference."""
    matches = [
        when(
            regexp_like(
                text, _build_pattern(_DELIMITED_HEADER_PATTERN, lit(delimiter))
            ),
            delimiter,
        )
        for delimiter in DELIMITERS
    ]
    return array_compact(array(*matches))


def choose_delimiter(text: Column, candidates: Column) -> Column:
    """Return the candidate for which the most records match the header's field count.

    Ties go to the earliest candidate.
    """

    def score_delimiter(delimiter: Column, rank: Column) -> Column:
        records = regexp_extract_all(
            text, _build_pattern(_RECORD_PATTERN, delimiter), 0
        )
        field_counts = transform(
            records, lambda record: count_fields(record, delimiter)
        )
        return struct(
            let(field_counts, _count_first_value), -rank, delimiter.alias("delimiter")
        )

    best_delimiter = array_max(transform(candidates, score_delimiter))["delimiter"]
    return when(size(candidates) > 1, best_delimiter).otherwise(get(candidates, 0))


def sniff_delimiter(text: Column) -> Column:
    """Infer a nonstandard delimiter as the most frequent candidate in the first non-blank line."""

    def find_most_frequent_candidate(line: Column) -> Column:
        def score_candidate(char: Column) -> Column:
            count = length(line) - length(replace(line, char, lit("")))
            return when(count > 0, struct(count, -F.ascii(char), char.alias("mark")))

        return array_max(transform(lit(_DELIMITER_CANDIDATES), score_candidate))["mark"]

    first_line = regexp_substr(text, lit(r"[^ \t\r\n][^\r\n]*+"))
    return let(first_line, find_most_frequent_candidate)


def to_csv_line(cells: Column) -> Column:
    """Serialize cells as one comma-separated record. Nulls are written as empty strings."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    # Quote a single empty field, since an empty line would be skipped on read.
    return regexp_replace(
        array_join(transform(cells, quote_if_needed), ",", ""), r"\A\z", '""'
    )


def to_comma_separated(record: Column, delimiter: Column) -> Column:
    """Convert a record to `to_csv_line` format, parsing its fields only if quoting is involved."""
    needs_parsing = record.contains('"') | (
        ~delimiter.eqNullSafe(",") & record.contains(",")
    )
    unquoted_line = replace(record, coalesce(delimiter, lit(",")), lit(","))
    return when(needs_parsing, to_csv_line(fields(record, delimiter))).otherwise(
        unquoted_line
    )


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("<delimiter>"), _escape_delimiter(delimiter))


def _escape_delimiter(delimiter: Column) -> Column:
    return coalesce(concat(lit("\\"), delimiter), lit(_NEVER_MATCH_PATTERN))


def _split(record: Column, delimiter: Column) -> Column:
    return split(record, _escape_delimiter(delimiter), -1)


def _extract_raw_fields(record: Column, delimiter: Column) -> Column:
    # Every match starts with the character before its field, so empty fields are found too.
    return regexp_extract_all(
        concat(lit("\n"), record), _build_pattern(_PREFIXED_FIELD_PATTERN, delimiter), 1
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _count_first_value(values: Column) -> Column:
    return size(values) - size(array_remove(values, get(values, 0)))
