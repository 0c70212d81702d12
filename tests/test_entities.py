"""Entity resolution tests for institutions and people. All names are synthetic."""

import random
import re
import unicodedata
from collections import Counter
from datetime import date
from itertools import combinations
from math import comb
from os.path import commonprefix

from grantlake.entities import people, spellings
from tests.support.graphs import connected_components
from tests.support.plain_files import WHITESPACE
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    read_rows,
    read_release_rows,
    collect_tuples,
)

RELEASE_SCHEMA = "id string, holder string, id_bolsa string, institution string, programme string, day date"


def normalize_text(text):
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", text or "")
        if not unicodedata.combining(c)
    )
    return re.sub(" +", " ", "".join(base_chars).lower().strip(WHITESPACE))


def is_within_one_edit(a, b):
    prefix_len = len(commonprefix([a, b]))
    return (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def test_institution_entities(spark, data_dir):
    def build_alias_key(row, kind):
        text = normalize_text(row[f"instituicaoexecutora_{kind}"])
        return f"{kind}:{text}" if text else None

    rows = read_rows(data_dir, "award_records")
    edges = [
        (build_alias_key(row, "sigla"), build_alias_key(row, "nome")) for row in rows
    ]
    counts = Counter(node for edge in edges for node in edge if node)
    assert_rows_equal(
        spellings.institution_entities(spark, data_dir),
        [
            (key, min(c), len(c), counts[key])
            for c in connected_components(counts, edges)
            for key in c
        ],
    )


def test_holder_entities_match_all_pairs_comparison(spark, data_dir):
    names = (
        normalize_text(row["bolsista"]) for row in read_rows(data_dir, "award_records")
    )
    counts = Counter(name for name in names if len(name) >= 5)
    components = connected_components(
        counts, (pair for pair in combinations(counts, 2) if is_within_one_edit(*pair))
    )
    assert_rows_equal(
        spellings.holder_entities(spark, data_dir),
        [
            (key, max(sorted(c), key=counts.get), len(c), counts[key])
            for c in components
            for key in c
        ],
    )


def test_linkage_meets_pairwise_precision_and_recall_thresholds(spark):
    rng = random.Random(0)

    def generate_word():
        return "".join(rng.choices("BCDFGLMNPRSTV", k=2) + rng.choices("AEIOULR", k=4))

    def corrupt_name(name):
        words = name.split()
        words[rng.randrange(len(words))] = generate_word()
        return " ".join(words)

    releases = [
        ("none", "NA", "1", "I1", "P1", None),
        ("none", None, None, None, None, None),
    ]
    for person in range(900):
        name = (
            "MARIA SILVA SANTOS"
            if person % 10 == 0
            else f"{generate_word()} {generate_word()} {generate_word()}"
        )
        institution = f"I{rng.randrange(60)}"
        for scholarship in range(1 if person % 10 == 0 else rng.randint(1, 3)):
            scholarship_fields = (
                f"{person}-{scholarship}",
                institution,
                f"P{rng.randrange(8)}",
            )
            start_year = rng.randint(2010, 2022)
            for year in range(start_year, start_year + 3):
                recorded_name = corrupt_name(name) if rng.random() < 0.1 else name
                releases.append(
                    (str(person), recorded_name, *scholarship_fields, date(year, 3, 1))
                )

    linked_rows = collect_tuples(
        people.link_people(make_df(spark, RELEASE_SCHEMA, releases)).select(
            "id", "person_id"
        )
    )

    def count_pairs(labels):
        return sum(comb(size, 2) for size in Counter(labels).values())

    resolved_rows = [row for row in linked_rows if row[1] is not None]
    assert len(linked_rows) == len(releases) == len(resolved_rows) + 2
    assert (
        count_pairs(resolved_rows)
        / count_pairs(predicted_id for _, predicted_id in resolved_rows)
        > 0.98
    )
    assert (
        count_pairs(resolved_rows)
        / count_pairs(true_id for true_id, _ in resolved_rows)
        > 0.95
    )


def test_linkage_preserves_all_awards(spark, data_dir):
    awards = [(row["id"], row["id_bolsa"]) for row in read_release_rows(data_dir)]
    linked_df = people.holder_linkage_model(spark, data_dir)
    assert_rows_equal(linked_df.select("id", "id_bolsa"), awards)
