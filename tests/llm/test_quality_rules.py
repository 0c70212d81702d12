import random
from collections import Counter

import pytest

from grantlake.llm.quality_rules import drop_low_quality, fit_prior, evaluate_quality
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support.tables import assert_rows_equal, make_df

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def junk(seed):
    return prose(seed).replace(" ", "### ")


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "a\r\n", " \n", "#| ", "é😀 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(200)
    ] + edge_case_rows()
    quality_df = evaluate_quality(make_documents(spark, rows))
    assert_rows_equal(
        quality_df.select(METRIC_COLUMNS),
        [expected_quality_metrics(*row[:2]) for row in rows],
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_drops_entire_spam_host_but_only_failing_documents_of_small_host(spark):
    hosts = {f"fine{n}.example": (20, n % 4) for n in range(12)}
    hosts |= {"spam.example": (40, 36), "unlucky.example": (3, 2), None: (30, 29)}
    rows, expected = [], []
    for host, (n_docs, n_failures) in hosts.items():
        for n in range(n_docs):
            source = host and [host, f"https://WWW.{host}:8080/page?n={n}"][n % 2]
            rows.append(
                (
                    len(rows),
                    (junk if n < n_failures else prose)(len(rows)),
                    "en",
                    source,
                )
            )
            if n >= n_failures and host != "spam.example":
                expected.append(rows[-1])
    # Copy a clean document from a good host to the spam host, and add a duplicate row.
    rows += [(*expected[0][:3], "spam.example"), expected[1]]
    assert_rows_equal(
        drop_low_quality(make_documents(spark, rows)),
        with_extra_columns([*expected, expected[1]]),
    )


def test_fit_prior_recovers_simulated_beta_parameters(spark):
    rng = random.Random(2)
    sizes = [rng.randint(1, 40) for _ in range(4000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = fit_prior(make_df(spark, "documents bigint, failures bigint", hosts))
    assert (prior.failures, prior.passes) == pytest.approx((2, 8), rel=0.2)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert evaluate_quality(empty_df).isEmpty()
    assert drop_low_quality(empty_df).dtypes == empty_df.dtypes
