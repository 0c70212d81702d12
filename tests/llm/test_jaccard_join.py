import random
from itertools import combinations

import pytest

from grantlake.llm.crowds import assign_proxies
from grantlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from grantlake.llm.minhash import Banding, compute_signatures
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    prose,
    seniority,
    with_extra_columns,
    split_words,
)
from tests.support.tables import assert_rows_equal


def ngram_set(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_classes(rows):
    """Cluster by brute force. Return rows sorted by ID, their cluster root indices and degrees."""
    rows = sorted(rows, key=seniority)
    ngram_sets = [ngram_set(row[1]) for row in rows]
    roots, degrees = list(range(len(rows))), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if 5 * overlap >= 4 * (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return rows, roots, degrees


def make_corpus():
    rng = random.Random(3)
    words = prose("chain", 400).split()
    variants = []
    for n in range(90):
        edited_words = prose("crowd", 150).split()
        for _ in range(n % 5):
            edited_words[rng.randrange(150)] = f"edit{n}"
        variants.append(" ".join(edited_words))
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    shared_passage = [f"{prose('passage', 70)} {prose(n, 30)}" for n in range(20)]
    # These pairs share 80 and 79 of 100 n-grams: exactly at the threshold and just below it.
    borderline = [
        prose("on", 104),
        prose("on", 84),
        prose("off", 104),
        prose("off", 83),
    ]
    texts = [*variants, *chain, *shared_passage, *borderline, prose("long", 19_000)]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


@pytest.mark.parametrize("slice_documents", [512, 16])
def test_clusters_and_degrees_match_brute_force_for_any_slice_size(
    spark, slice_documents
):
    rows, roots, degrees = reference_classes(make_corpus())
    expected = [
        (row[0], rows[roots[n]][0], degrees[n], roots[n] == n)
        for n, row in enumerate(rows)
    ]
    config = SimilarityConfig(slice_documents=slice_documents)
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, make_corpus()), config), expected
    )


def make_templated_corpus():
    """Build templates filled with unique words, plus exact copies and texts that quote them."""

    def fill_template(seed, length, *substitutions):
        words = prose(seed, length).split()
        for position, word in substitutions:
            words[position] = word
        return " ".join(words)

    similar_variants = [
        fill_template("form", 90, (20 * (n % 3), f"a{n}")) for n in range(45)
    ]
    # Variants of a short template are not similar to each other; only the unfilled one links them.
    linked_variants = [fill_template("short", 55, (25, f"b{n}")) for n in range(40)] + [
        prose("short", 55)
    ]
    isolated_variants = [fill_template("lone", 55, (25, f"c{n}")) for n in range(40)]
    quoting_texts = [
        f"{text} {prose(n, 8 + n)}" for n, text in enumerate(similar_variants[:16])
    ]
    texts = [
        *similar_variants,
        *similar_variants[:7],
        *linked_variants,
        *isolated_variants,
        *isolated_variants[:2],
    ]
    return list(enumerate(texts + quoting_texts, start=1000))


@pytest.mark.parametrize("crowd_documents", [1, 6, 25])
def test_pruning_oversized_buckets_preserves_clusters_and_degrees(
    spark, crowd_documents
):
    input_rows = make_corpus() + make_templated_corpus()
    rows, roots, degrees = reference_classes(input_rows)
    expected = [
        (row[0], rows[roots[n]][0], degrees[n], roots[n] == n)
        for n, row in enumerate(rows)
    ]
    config = SimilarityConfig(crowd_documents=crowd_documents, slice_documents=16)
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, input_rows), config), expected
    )


def test_templated_and_shared_passage_documents_reduce_to_one_proxy(spark):
    templated_rows = [(n, f"{prose('form')} number{n}") for n in range(300)]
    shared_passage_rows = [
        (n, f"{prose('passage')} {prose(n, 40)}") for n in range(300, 600)
    ]
    docs_df = make_documents(spark, templated_rows + shared_passage_rows).select(
        "doc_id", "text"
    )
    signatures_df = compute_signatures(docs_df, 5, SimilarityConfig().banding, seed=0)
    nodes_df = signatures_df.selectExpr(
        "identity.doc_id AS node", "1 AS copies", "ngrams", "fingerprint"
    )
    proxies_df = assign_proxies(
        nodes_df.join(docs_df.toDF("node", "text"), "node"), 5, 0.8
    )
    assert_rows_equal(proxies_df, [(n, 0, 300 * (n == 0), 299) for n in range(300)])


def test_keeps_one_document_per_cluster(spark):
    rows, roots, _ = reference_classes(make_corpus())
    assert_rows_equal(
        drop_near_duplicates(make_documents(spark, make_corpus())),
        with_extra_columns(rows[n] for n in set(roots)),
    )


def test_banding_uses_most_rows_per_band_that_meet_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="too few"):
        Banding.for_recall(0.1, 0.9999, 8)


@pytest.mark.parametrize("count", [0, 3])
def test_dissimilar_documents_form_singleton_clusters(spark, count):
    clusters_df = find_near_duplicates(
        make_documents(spark, [(n, prose(n)) for n in range(count)])
    )
    assert_rows_equal(clusters_df, [(n, n, 0, True) for n in range(count)])
