import math

import numpy as np
import pytest

from grantlake.llm.importance import ImportanceModel, select_example_documents, resample
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support.tables import make_df, collect_tuples


def make_junk_text(seed):
    words = prose(seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 60)][
        seed % 3
    ]


def test_selects_held_out_prose_and_rejects_junk(spark, partitions):
    rows = [(n, make_junk_text(n) if n % 5 == 0 else prose(n)) for n in range(1000)]
    docs_df = make_documents(spark, rows)
    known_good_df = make_df(
        spark, "doc_id bigint", [(n,) for n in range(600) if n % 5] + [(None,)]
    )
    model = ImportanceModel.fit(
        select_example_documents(docs_df, known_good_df), docs_df, buckets=2048
    )
    results = sorted(collect_tuples(resample(docs_df, model, k=800)))
    assert sum(selected for _, selected, _, _ in results) == 800
    assert (
        np.mean([selected == bool(n % 5) for n, selected, _, _ in results[600:]]) > 0.98
    )
    partitions(7)
    assert (
        sorted(
            collect_tuples(resample(make_documents(spark, rows[::-1]), model, k=800))
        )
        == results
    )


def test_samples_documents_in_proportion_to_weights(spark):
    docs_df = make_documents(spark, [(n, "ab"[n % 2]) for n in range(20_000)])
    target_df = make_documents(spark, [(n, "aaab"[n % 4]) for n in range(400)])
    model = ImportanceModel.fit(target_df, docs_df, buckets=64, smoothing=1e-6)
    selected_rows = resample(docs_df, model, k=1000).filter("selected").collect()
    assert np.mean([row.doc_id % 2 == 0 for row in selected_rows]) == pytest.approx(
        0.75, abs=0.04
    )
    weights = sorted({math.exp(row.log_weight) for row in selected_rows})
    assert weights == pytest.approx([0.5, 1.5], rel=0.01)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_empty_target_yields_uniform_weights(spark, rows):
    docs_df = make_documents(spark, rows)
    results = resample(
        docs_df, ImportanceModel.fit(make_documents(spark, []), docs_df), k=5
    ).collect()
    assert sorted((r.draw, r.selected) for r in results) == [
        (n + 1, n < 5) for n in range(len(rows))
    ]
    assert all(abs(row.log_weight) < 1e-6 for row in results)
