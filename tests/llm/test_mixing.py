import math
import random
from collections import Counter

import pytest

from grantlake.llm.mixing import MixConfig, mix_sources, plan_mix, assign_cyclic_weights
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support.tables import assert_rows_equal, make_df

SOURCES = ["hot"] * 6 + ["a", "B", "é", "z", "￿", "😀", None]


def make_corpus():
    rng = random.Random(4)
    rows = [
        (n, prose(n, rng.randint(0, 400)), "en", rng.choice(SOURCES))
        for n in range(400)
    ]
    return rows + edge_case_rows()


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_plan_meets_source_targets_and_mix_matches_plan(spark, partitions):
    rows, sizes = make_corpus(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    docs_df = make_documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_rows = plan_mix(docs_df, weights_df).collect()

    keys = [
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows
    ]
    assert Counter(row[:3] for row in plan_rows) == Counter(keys)
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / sizes[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(r.copies * r.size for r in source_rows) - target) < max(
            r.size for r in source_rows
        )

    partitions(7)
    copies_by_key = {row[:3]: row.copies for row in plan_rows}
    expected = [row for row, key in zip(rows, keys) for _ in range(copies_by_key[key])]
    mixed_df = mix_sources(make_documents(spark, rows[::-1]), weights_df)
    assert_rows_equal(mixed_df, with_extra_columns(expected))


def test_reallocates_budget_from_unweighted_and_empty_sources(spark):
    docs_df = make_documents(
        spark, [(1, "a b", "en", "x"), (2, "c d", "en", "y"), (3, None, "en", "z")]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("x", 1.0), ("z", 1.0), ("gone", 9.0)]
    )
    plan_df = plan_mix(docs_df, weights_df, MixConfig(budget=5, max_repeats=3))
    assert_rows_equal(
        plan_df.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()
