"""Lossless parsing and serialization of JSON of any size or depth, for use on executors.

Spark's parsers rewrite ``1.50`` as ``1.5``, and reject long strings, long numbers and deep nesting
as syntax errors. Python's parser is limited only by recursion depth, so documents that exceed that
limit fall back to an iterative parser with an explicit stack.
"""

import json
import re
from collections.abc import Iterator

_LONE_SURROGATE_PATTERN = re.compile(
    r"(\\\\|\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w)|\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)
_PUNCTUATION_PATTERN = re.compile(r"[ \t\r\n]*([\[\]{},:]|\Z)?")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class RawJson(str):
    """A JSON fragment preserved verbatim, such as a number literal."""

    __slots__ = ()


def parse(text: str | None):
    """Parse exactly one JSON value. Return None for invalid input as well as for ``null``."""
    text = text or ""
    if "\\ud" in text or "\\uD" in text:
        # A lone surrogate is valid JSON but cannot be encoded as UTF-8.
        text = _LONE_SURROGATE_PATTERN.sub(lambda match: match[1] or r"\ufffd", text)
    try:
        try:
            return _DECODER.decode(text)
        except RecursionError:
            return _parse_tokens(_tokenize(text, _DECODER))
    except ValueError:
        return None


def to_compact_json(value) -> str:
    """Serialize a parsed value to JSON with no whitespace between tokens."""
    chunks, stack = [], [value]
    while stack:
        match stack.pop():
            case RawJson(text):
                chunks.append(text)
            case list(items):
                inner = [part for item in items for part in (RawJson(","), item)]
                stack += reversed([RawJson("["), *inner[1:], RawJson("]")])
            case dict(members):
                comma, colon = RawJson(","), RawJson(":")
                inner = [
                    part
                    for key, item in members.items()
                    for part in (comma, key, colon, item)
                ]
                stack += reversed([RawJson("{"), *inner[1:], RawJson("}")])
            case scalar:
                chunks.append(json.dumps(scalar, ensure_ascii=False))
    return "".join(chunks)


def as_text(value) -> str | None:
    """Return the value if it is a JSON string, otherwise None."""
    return value if type(value) is str else None


def as_integer(value) -> int | None:
    """Return the value as an int if it is a JSON integer that fits in 64 bits, otherwise None."""
    if isinstance(value, RawJson) and re.fullmatch(r"-?\d{1,19}", value):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def _raise_invalid_json(unexpected):
    raise ValueError(f"{unexpected} is not JSON here")


def _deduplicate_keys(pairs: list[tuple]) -> dict:
    """Deduplicate object keys, keeping the value and position of the last occurrence."""
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members


class _Decoder(json.JSONDecoder):
    """Decoder shared by all documents, as creating one costs as much as parsing a short one."""

    def __init__(self):
        number_hooks = {
            "parse_int": RawJson,
            "parse_float": RawJson,
            "parse_constant": _raise_invalid_json,
        }
        super().__init__(**number_hooks, object_pairs_hook=_deduplicate_keys)

    def __reduce__(self):
        """Recreate the decoder in each task, because its scanner cannot be pickled."""
        return type(self), ()


_DECODER = _Decoder()


def _tokenize(text: str, decoder: json.JSONDecoder) -> Iterator[str | list]:
    """Yield punctuation as strings and scalars as one-item lists, then "" indefinitely at EOF."""
    position = 0
    while True:
        match = _PUNCTUATION_PATTERN.match(text, position)
        if match[1] is None:
            scalar, position = decoder.raw_decode(text, match.end())
            yield [scalar]
        else:
            position = match.end()
            yield match[1]


def _parse_tokens(tokens: Iterator[str | list]):
    """Parse the output of `_tokenize`, treating the document as a one-item list closed by EOF."""
    stack, token = [("", [])], next(tokens)
    while True:
        closing_token, items = stack[-1]
        if closing_token == "}":
            if (
                not isinstance(token, list)
                or as_text(token[0]) is None
                or next(tokens) != ":"
            ):
                _raise_invalid_json(token)
            items += token
            token = next(tokens)
        if isinstance(token, list):
            items += token
            token = next(tokens)
        else:
            stack.append(
                (_CLOSING_BRACKETS.get(token) or _raise_invalid_json(token), [])
            )
            if (token := next(tokens)) != stack[-1][0]:
                continue
        while token == stack[-1][0]:
            closing_token, items = stack.pop()
            if not stack:
                return items[0] if len(items) == 1 else _raise_invalid_json(",")
            value = (
                items
                if closing_token == "]"
                else _deduplicate_keys(list(zip(items[::2], items[1::2])))
            )
            stack[-1][1].append(value)
            token = next(tokens)
        token = next(tokens) if token == "," else _raise_invalid_json(token)
