"""Language identification using error-correcting output codes (ECOC).

Each language has a binary codeword with a large Hamming distance from all the others. One logistic
classifier per bit is trained on hashed character n-grams. A text is assigned the language whose
codeword is nearest to the predicted bits, which tolerates a few bit errors. Distance is the
logistic loss of each bit, weighted by that classifier's accuracy on the language (Escalera, Pujol
and Radeva, "On the decoding process in ternary error-correcting output codes").

The classifiers are trained on a bounded sample. Inference processes whole texts with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from grantlake.llm.batches import slice_text_batches
from grantlake.llm.documents import document_id, deterministic_uniform, text_or_empty
from grantlake.session import stash

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_MAX_EXHAUSTIVE_LANGUAGES = 6
_TRAINING_STEPS = 600
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_EXAMPLES_SCHEMA = "turn double, lang string, buckets array<short>, values array<float>"

Features = tuple[np.ndarray, np.ndarray]


def build_codewords(num_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language. Any two differ in about half their bits.

    Small language sets use an exhaustive code, with one bit per binary split. Larger sets use rows
    of a Hadamard matrix.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    hadamard = np.ones((1, 1))
    while len(hadamard) < num_languages:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    return hadamard[:num_languages, 1:]


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: codewords, per-bit classifier weights and per-language bit reliabilities."""

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        max_examples: int = 4000,
        max_languages: int = 512,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` distinct texts.

        The limit is split evenly across languages. Rows with a null language or no letters are
        ignored.
        """
        sample = _sample_training_features(
            labeled_df, max_examples, max_languages, seed
        )
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        examples = [
            (buckets.values.to_numpy(), values.values.to_numpy())
            for buckets, values in zip(sample["buckets"], sample["values"])
        ]
        codewords = build_codewords(len(languages))
        weights = _fit_bit_classifiers(examples, codewords[labels], seed)
        correct_counts = np.ones_like(codewords)
        np.add.at(
            correct_counts,
            labels,
            _compute_margins(examples, weights) * codewords[labels] > 0,
        )
        return cls(
            list(languages),
            codewords,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def identify(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and ``ambiguous`` for each row.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties
        go to the first language in code point order. Null texts, texts with no letters, and all
        texts if the model had no training data, get ``und`` with score 0 and are ambiguous.
        Predictions depend only on the text, so ids may be null or duplicated. Empty input returns
        an empty DataFrame.
        """
        schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
        texts_df = docs.select(document_id(), text_or_empty())
        return texts_df.mapInArrow(partial(self._identify, min_score_gap), schema)

    def scores(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit margins into language scores that sum to 1."""
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (1, -1)
        )
        likelihoods = np.exp(
            (losses.min(axis=1, keepdims=True) - losses) * self.code.shape[1]
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _identify(
        self, min_score_gap: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # "und" always scores 0, so argmax selects it only when no language was scored.
        lang_labels = pa.array([UNDETERMINED, *self.languages])
        for batch in slice_text_batches(batches):
            scores = np.zeros((len(batch), len(lang_labels)))
            if self.languages:
                has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
                margins = _compute_margins(
                    _extract_ngram_features(batch["text"].filter(has_letter)),
                    self.weights,
                )
                scores[has_letter.to_numpy(zero_copy_only=False), 1:] = self.scores(
                    margins
                )
            best_score = scores.max(axis=1)
            second_score = np.sort(scores)[:, :-1].max(axis=1, initial=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": lang_labels.take(scores.argmax(axis=1)),
                    "score": best_score,
                    "ambiguous": best_score - second_score < min_score_gap,
                }
            )


def _sample_training_features(
    labeled_df: DataFrame, max_examples: int, max_languages: int, seed: int
) -> pa.Table:
    lang = col("lang").cast("string").alias("lang")
    valid_df = labeled_df.select(lang, text_or_empty()).filter(col("lang").isNotNull())
    counts_by_lang = dict(valid_df.groupBy("lang").count().take(max_languages + 1))
    if len(counts_by_lang) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    lang_count = (
        map_from_arrays(lit(list(counts_by_lang)), lit(list(counts_by_lang.values())))[
            lang
        ]
        if counts_by_lang
        else 0
    )
    # "turn" approximates a text's random rank within its language, giving a class-balanced sample.
    sample_df = (
        valid_df.withColumn("turn", deterministic_uniform(seed, "text") * lang_count)
        .filter(
            (col("turn") < max_examples / max(len(counts_by_lang), 1))
            & col("text").rlike(_LETTER_PATTERN)
        )
        .distinct()
    )
    features_df = stash(sample_df.mapInArrow(_featurize_batches, _EXAMPLES_SCHEMA))
    rank_cutoff_df = (
        features_df.select("turn")
        .orderBy("turn")
        .limit(max_examples)
        .agg(F.max("turn"))
    )
    examples = features_df.filter(col("turn") <= rank_cutoff_df.scalar()).toArrow()
    return examples.sort_by([("turn", "ascending"), ("lang", "ascending")])


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        buckets, values = zip(*_extract_ngram_features(batch["text"]))
        columns = {"buckets": pa.array(buckets), "values": pa.array(values)}
        yield pa.record_batch({"turn": batch["turn"], "lang": batch["lang"], **columns})


def _extract_ngram_features(texts: pa.Array) -> list[Features]:
    """Return each text's character n-gram hash buckets and the square roots of their frequencies."""
    features = []
    for text in pc.utf8_lower(texts).to_pylist():
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        hashes = [code_points * np.uint32(0x9E3779B1)]
        for length in range(1, _MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[length:])
                * np.uint32(0x85EBCA6B)
            )
        counts = np.bincount(np.concatenate(hashes) >> (32 - _FEATURE_BITS))
        buckets = np.flatnonzero(counts > 0)
        values = np.sqrt(counts[buckets] / counts.sum(), dtype=np.float32)
        features.append((buckets.astype(np.int16), values))
    return features


def _compute_margins(examples: Sequence[Features], weights: np.ndarray) -> np.ndarray:
    margins = [values @ weights.take(buckets, axis=0) for buckets, values in examples]
    return np.reshape(margins, (len(examples), weights.shape[1]))


def _fit_bit_classifiers(
    examples: Sequence[Features], target_bits: np.ndarray, seed: int
) -> np.ndarray:
    """Fit one logistic regression per column of ``target_bits`` in a single AdaGrad loop."""
    weights = np.zeros((1 << _FEATURE_BITS, target_bits.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-3)
    rng = np.random.default_rng(seed)
    for _ in range(_TRAINING_STEPS if examples else 0):
        batch_indices = rng.integers(len(examples), size=_BATCH_SIZE)
        inputs = np.zeros((len(batch_indices), len(weights)), np.float32)
        for row, index in zip(inputs, batch_indices):
            row.put(*examples[index])
        errors = (np.tanh(inputs @ weights / 2) - target_bits[batch_indices]) / 2
        gradient = (errors.T.astype(np.float32) @ inputs).T
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights
