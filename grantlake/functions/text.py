"""Column functions for text cleaning, case conversion, collation and hashing."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    collate,
    initcap,
    isnull,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    substring,
    to_json,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

WHITESPACE_CHARS = " \t\r\n"
FALLBACK_NAME = "recurso"

_WORD_BREAK = "\0 "

# Letters whose title case, as returned by ``initcap``, differs from their upper case.
_TITLE_CASE_DIGRAPHS = "ǅǈǋǲ"


def trim_whitespace(text: Column | str) -> Column:
    """Strip spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(WHITESPACE_CHARS))


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the text fully matches regex ``pattern``, ignoring surrounding whitespace."""
    return regexp_like(text, lit(rf"\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return matches_pattern(text, "")


def is_missing(text: Column | str) -> Column:
    """Check whether a value is null, blank or the string ``null`` (case-insensitive)."""
    text = (col(text) if isinstance(text, str) else text).cast("string")
    # Checking the first byte rules out most values and is far cheaper than a regex match.
    maybe_missing = (text < "!") | text.startswith("n") | text.startswith("N")
    return isnull(text) | (maybe_missing & matches_pattern(text, "(?i:null)?"))


def missing_to_null(text: Column) -> Column:
    """Replace missing values with null, leaving all others unchanged."""
    return when(~is_missing(text), text)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and uppercase a category label for grouping. Blank labels become null."""
    return upper(empty_to_null(trim_whitespace(text)))


def title_case(text: Column | str) -> Column:
    """Capitalize each alphanumeric run: ``ET-QA d'ÁGUA`` becomes ``Et-Qa D'Água``.

    ``initcap`` only treats spaces as word boundaries, so a temporary marker is inserted after all
    other separators. This keeps the whole expression eligible for code generation.
    """
    marked = regexp_replace(text, r"[^\p{L}\p{Nd} ]", f"$0{_WORD_BREAK}")
    capitalized = replace(initcap(marked), lit(_WORD_BREAK), lit(""))
    for digraph in _TITLE_CASE_DIGRAPHS:
        capitalized = replace(capitalized, lit(digraph), lit(digraph.upper()))
    is_initcap_safe = regexp_like(text, lit(r"\A[\p{L}\p{Nd} &&[^Ǆ-ǌǱ-ǳ]]*+\z"))
    return when(is_initcap_safe, initcap(text)).otherwise(capitalized)


def dictionary_key(text: Column | str) -> Column:
    """Return a Unicode collation sort key: base letters first, then accents, then case."""
    return collate(text, "UNICODE")


def slugify(text: Column | str) -> Column:
    """Convert text to a file name slug of ``a-z``, digits, underscores and single inner hyphens."""
    hyphenated = regexp_replace(lower(text), "[^a-z0-9_]+", "-")
    return coalesce(empty_to_null(btrim(hyphenated, lit("-"))), lit(FALLBACK_NAME))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, strip accents, trim and collapse spaces. Best applied to distinct values."""
    decomposed = arrow_udf(_normalize_nfd, StringType())(text)
    unaccented = lower(regexp_replace(decomposed, r"\p{M}+", ""))
    return regexp_replace(trim_whitespace(unaccented), " {2,}", " ")


def fingerprint(values: Column | str) -> Column:
    """Hash a struct or array to a 128-bit digest that distinguishes null from empty values.

    Returns a hex string, because Spark's array set functions hash strings but compare binary
    values pairwise.
    """
    return substring(sha2(to_json(values), 256), 1, 32)


def hash_join_key(*features: Column | str) -> Column:
    """Hash a model's features into a single null-safe join key."""
    return xxhash64(*features, *map(isnull, features))


def _normalize_nfd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, "NFD")
