"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models are estimated over hashed unigrams and bigrams: one for the target corpus
and one for the full raw corpus. A document's importance weight is its likelihood ratio under the
two models. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights (Xie et al., "Data selection for language models via
importance resampling").

Counts are pre-aggregated per task and the models have a fixed size, so text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, xxhash64

from grantlake.llm.batches import Words, combine_hashes, slice_text_batches
from grantlake.llm.documents import (
    document_id,
    document_key,
    deterministic_uniform,
    text_or_empty,
)
from grantlake.operators.ordered import scan_in_order, sum_before
from grantlake.session import stash

_PUNCTUATION_PATTERN = r"[^\pL\pM\pN\s]+"

# Bigrams of a repeated token share a reserved bucket; hashing would otherwise hide the repetition.
_REPEATED_TOKEN_BUCKET = 0


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target corpus to the raw corpus."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        buckets: int = 1 << 14,
        smoothing: float = 1.0,
    ) -> "ImportanceModel":
        """Fit the model from all n-grams in the ``text`` column of both DataFrames.

        Target counts are smoothed toward the raw distribution with ``smoothing`` pseudocounts per
        bucket, so an empty target gives every document the same weight.
        """
        target_counts = _compute_bucket_counts(target_df, buckets)
        raw_counts = _compute_bucket_counts(raw_df, buckets)
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        smoothed_counts = target_counts + smoothing * buckets * raw_probs
        return cls(np.log(smoothed_counts / smoothed_counts.sum() / raw_probs))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return the document key (``identity``) and ``log_weight`` for each row."""
        schema = "identity struct<doc_id: bigint, content: bigint>, log_weight double"
        return docs.select(document_key(), text_or_empty()).mapInArrow(
            self._weigh, schema
        )

    def _weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_indices, features = _extract_ngram_features(
                batch["text"], len(self.log_ratios)
            )
            log_weights = np.bincount(
                doc_indices, self.log_ratios[features], len(batch)
            ).astype(float)
            yield pa.record_batch(
                {"identity": batch["identity"], "log_weight": log_weights}
            )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``selected`` (true for ``k`` rows), ``log_weight`` and ``draw`` per row.

    ``draw`` is the 1-based sampling order, so filtering on it yields any smaller sample. Null or
    empty text has log weight 0. Duplicate rows get the same noise and consecutive draws, and null
    ids are treated like any other id. Empty input returns an empty DataFrame. Results are
    deterministic.
    """
    gumbel_noise = -log(-log(deterministic_uniform(seed, "identity")))
    keyed_df = stash(model.weigh(docs)).withColumn(
        "lateness", -(col("log_weight") + gumbel_noise)
    )
    ranked_df = scan_in_order(
        keyed_df, [], ["lateness", "identity"], earlier=sum_before(lit(1))
    )
    return ranked_df.select(
        "identity.doc_id",
        (col("earlier") < k).alias("selected"),
        "log_weight",
        (col("earlier") + 1).alias("draw"),
    )


def select_example_documents(
    docs: DataFrame, ids_df: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Select documents by ``doc_id``, sampling ``max_examples`` of the ids if there are more.

    The limit keeps the ids small enough to broadcast, which avoids shuffling the corpus.
    """
    sampled_ids_df = (
        ids_df.select(document_id())
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")


def _compute_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    partial_counts_df = docs.select(text_or_empty()).mapInArrow(
        partial(_count_buckets_in_batches, buckets), "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _count_buckets_in_batches(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in slice_text_batches(batches):
        counts += np.bincount(
            _extract_ngram_features(batch["text"], buckets)[1], minlength=buckets
        )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _extract_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram, including punctuation."""
    tokens = Words.of(pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, r" \0 "))
    token_hashes = tokens.hashes()
    doc_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    bigram_ends = np.flatnonzero(doc_indices[1:] == doc_indices[:-1]) + 1
    bigram_tokens = [token_hashes[bigram_ends - 1], token_hashes[bigram_ends]]
    ngram_hashes = np.concatenate([token_hashes, combine_hashes(bigram_tokens)])
    features = 1 + (ngram_hashes % np.uint64(buckets - 1)).astype(np.int64)
    features[len(token_hashes) :][
        bigram_tokens[0] == bigram_tokens[1]
    ] = _REPEATED_TOKEN_BUCKET
    return np.concatenate([doc_indices, doc_indices[bigram_ends]]), features
