"""Helpers for building small test corpora with edge cases. All texts are synthetic."""

import random
import re

from tests.support.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, added to the input to check for name collisions.
CLASHING_NAMES = (
    "document identity content key range run place kept size shard slot part cell host words rows "
    "copies row weight salt blob path node bucket block ids turn text_sha256 col _range"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    " one ",
    "no break spaces\x85here",
    "nul\x00 and 😀 and é and 中文",
    "▁marked ▁▁ words▁",
    "x" * 30_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words=60, syllables="ba ne li to ru ka me si do vu pa ge".split()):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def edge_case_rows(first_id=9000):
    """Return rows with unusual and very long texts, null/extreme/reused IDs and duplicates."""
    rows = [(first_id + n, text, "en", "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (first_id + 50, prose("repeated"), None, None)
    return rows + [
        (first_id + 51, prose("long", 20_000), "en", "odd"),
        (None, prose("anonymous"), "en", None),
        (None, prose("repeated"), "en", ""),
        (None, None, None, None),
        (-(2**63), prose("least"), "en", "odd"),
        (2**63 - 1, prose("least"), "en", "odd"),
        (first_id + 50, prose("same id"), "en", "odd"),
        *[duplicate_row] * 3,
    ]


def make_documents(spark, rows):
    """Build a documents DataFrame with an extra column for each of `CLASHING_NAMES`."""
    extra_ddl = "".join(f", {name} string" for name in CLASHING_NAMES)
    padded_rows = [(*row, *[None] * (4 - len(row)), *CLASHING_NAMES) for row in rows]
    return make_df(spark, DOCUMENTS_SCHEMA + extra_ddl, padded_rows)


def with_extra_columns(rows):
    """Pad rows with nulls and the extra columns to match the output of `make_documents`."""
    return [(*row, *[None] * (4 - len(row)), *CLASHING_NAMES) for row in rows]


def seniority(row):
    """Return a sort key that orders rows by ID, nulls last."""
    return row[0] is None, row[0] or 0
