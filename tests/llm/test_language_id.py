import random
from itertools import combinations

import numpy as np
import pytest

from grantlake.llm.language_id import LanguageModel, build_codewords
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support.tables import assert_rows_equal

SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstvßñ" for vowel in "aeiouéö"]


def make_language_text(language, seed, num_words=30):
    return prose(seed, num_words, random.Random(language).sample(SYLLABLES, 20))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on nine synthetic languages, with the first as the majority class."""
    languages = [n % 20 if n % 20 < 9 else 0 for n in range(1000)]
    rows = [
        (n, make_language_text(language, n), f"l{language}")
        for n, language in enumerate(languages)
    ]
    rows += [(1, "123", "digits"), (2, None, "nothing"), (3, "unlabelled", None)]
    return LanguageModel.fit(make_documents(spark, rows), max_examples=360)


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = build_codewords(languages)
    assert all(
        2 * (a != b).sum() >= codewords.shape[1] for a, b in combinations(codewords, 2)
    )


def test_identifies_language_of_holdout_texts(spark, model):
    rows = [
        (n, make_language_text(n % 9, f"new {n}"), "misleading") for n in range(270)
    ]
    predictions = model.identify(make_documents(spark, rows)).collect()
    is_correct = [
        row.lang_pred == f"l{row.doc_id % 9}" and not row.ambiguous
        for row in predictions
    ]
    assert np.mean(is_correct) > 0.98


def test_scores_correct_bit_errors_and_tie_at_midpoint(model):
    corrupted = 3 * model.code
    corrupted[:, :3] *= -1
    assert model.scores(corrupted).argmax(axis=1).tolist() == list(range(9))
    midpoint_scores = model.scores(3 * (model.code[:1] + model.code[1:2]))
    assert midpoint_scores[0, :2] == pytest.approx([0.5, 0.5], abs=0.05)


def test_prediction_uses_full_text(spark, model):
    text = make_language_text(1, 0, 2000) + " " + make_language_text(2, 0, 30_000)
    assert model.identify(make_documents(spark, [(1, text)])).first().lang_pred == "l2"


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 ½ _ … 😀")]
    predictions_df = model.identify(make_documents(spark, rows))
    expected = [(row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred = 'und' AND ambiguous"), expected
    )
    assert predictions_df.filter("score NOT BETWEEN 0 AND 1").isEmpty()
    assert model.identify(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("known", "expected"), [([], "und"), ([(1, "some words", "en")], "en")]
)
def test_handles_fewer_than_two_training_languages(spark, known, expected):
    model = LanguageModel.fit(make_documents(spark, known))
    predictions_df = model.identify(
        make_documents(spark, [(1, "other text"), (2, "42")])
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), [(1, expected), (2, "und")]
    )
