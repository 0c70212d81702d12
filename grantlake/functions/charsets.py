"""Lenient decoding of downloaded bytes using native Spark expressions.

Spark's ``decode`` fails on invalid bytes and doesn't support windows-1252. These expressions
replace every undefined byte or malformed sequence with U+FFFD, as Unicode recommends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
)

REPLACEMENT_CHAR = "\ufffd"
SINGLE_BYTE_CHARSETS = ("iso-8859-1", "windows-1252")

# Maps declared encodings (lowercase, without hyphens or underscores) to their canonical names.
_CHARSET_ALIASES = {
    "utf8": "utf-8",
    "iso88591": "iso-8859-1",
    "latin1": "iso-8859-1",
    "windows1252": "windows-1252",
    "cp1252": "windows-1252",
    "utf16": "utf-16",
}

# The only bytes that windows-1252 and iso-8859-1 decode differently.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def normalize_charset(declared_charset: Column) -> Column:
    """Return the canonical charset name, defaulting to ``utf-8`` if missing or unrecognized."""
    alias_map = create_map(
        *(lit(name) for pair in _CHARSET_ALIASES.items() for name in pair)
    )
    canonical_name = try_element_at(
        alias_map, translate(lower(declared_charset), "-_", "")
    )
    return when(declared_charset != "", canonical_name).otherwise("utf-8")


def decode(content: Column, charset: Column) -> Column:
    """Decode bytes using a charset from `normalize_charset`, stripping one leading BOM."""
    content = coalesce(content, lit(b""))
    latin1_text = F.decode(content, "ISO-8859-1")
    cp1252_text = translate(
        latin1_text,
        _WINDOWS_BYTES.decode("iso-8859-1"),
        _WINDOWS_BYTES.decode("cp1252", "replace"),
    )
    is_big_endian = substring(content, 1, 2) == lit(b"\xfe\xff")
    text = (
        when(charset == "utf-8", make_valid_utf8(content.cast("string")))
        .when(charset == "iso-8859-1", latin1_text)
        .when(charset == "windows-1252", cp1252_text)
        .when(
            (charset == "utf-16") & is_big_endian,
            _decode_utf16(content, "UTF-16BE", "{}.."),
        )
        .when(charset == "utf-16", _decode_utf16(content, "UTF-16LE", "..{}"))
    )
    return regexp_replace(text, "\\A\ufeff", "")


def is_multibyte_utf8(content: Column) -> Column:
    """Return whether the bytes are valid non-ASCII UTF-8, which is unlikely in other charsets."""
    text = content.cast("string")
    return when(is_valid_utf8(text), length(text) < length(content)).otherwise(False)


def _decode_utf16(content: Column, charset: str, unit_template: str) -> Column:
    """Decode UTF-16 after replacing unpaired surrogates and truncated trailing bytes in hex form.

    ``unit_template`` is the regex for one code unit, with a placeholder for its high byte.
    """
    high_surrogate = unit_template.format("D[89AB]")
    low_surrogate = unit_template.format("D[C-F]")
    valid_pattern = (
        f"{unit_template.format('(?!D[89A-F])..')}|{high_surrogate}{low_surrogate}"
    )
    malformed_pattern = rf"{high_surrogate}..\z|....|.."
    replacement = REPLACEMENT_CHAR.encode(charset).hex()
    repaired_hex = regexp_replace(
        F.hex(content),
        rf"\G((?:{valid_pattern})*+)(?:{malformed_pattern})",
        f"$1{replacement}",
    )
    return F.decode(unhex(repaired_hex), charset)
