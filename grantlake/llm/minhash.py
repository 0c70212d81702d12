"""MinHash signatures and locality-sensitive hashing (LSH) buckets for word n-gram sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from grantlake.llm.batches import (
    Words,
    combine_hashes,
    lengths_to_offsets,
    slice_text_batches,
)
from grantlake.llm.documents import document_key, text_or_empty

# A bucket ID is the band index followed by this many bits of the band's hash.
BAND_HASH_BITS = 54

_MAX_BANDS = 1 << (63 - BAND_HASH_BITS)
_NGRAMS_PER_STEP = 512
_SIGNATURE_SCHEMA = (
    "identity struct<doc_id: bigint, content: bigint>, "
    "digest binary, fingerprint bigint, ngrams bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the banding with the most rows per band that reaches ``recall`` at ``similarity``.

        More rows per band produce fewer false positives, but require more bands.
        """
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, _MAX_BANDS) + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall}")

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def compute_signatures(
    docs: DataFrame, ngram_words: int, banding: Banding, seed: int
) -> DataFrame:
    """Return each row's ``identity`` with the ``digest``, size and LSH ``buckets`` of its n-gram set.

    ``fingerprint`` is the XOR of the set's hashes, so elements can later be removed from it.
    """
    shape = (3, banding.bands, banding.rows)
    constants = np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)
    signature_fn = partial(
        _compute_batch_signatures, ngram_words, constants | np.uint64(1)
    )
    return docs.select(document_key(), text_or_empty()).mapInArrow(
        signature_fn, _SIGNATURE_SCHEMA
    )


def build_ngram_sets(texts: pa.Array, ngram_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit n-gram hashes of each text, in ascending order."""
    words = Words.of(texts)
    columns, counts = words.ngrams(words.hashes(), ngram_words)
    return list(
        map(
            _sorted_unique,
            np.split(combine_hashes(columns), lengths_to_offsets(counts)[1:-1]),
        )
    )


def _compute_batch_signatures(
    ngram_words: int, constants: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers, increments = constants[:2].astype(np.uint32).reshape(2, -1)
    for batch in slice_text_batches(batches):
        ngram_sets = build_ngram_sets(batch["text"], ngram_words)
        signatures = np.stack(
            [_compute_minhash(hashes, multipliers, increments) for hashes in ngram_sets]
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in ngram_sets],
                "fingerprint": np.array(
                    list(map(np.bitwise_xor.reduce, ngram_sets))
                ).view(np.int64),
                "ngrams": list(map(len, ngram_sets)),
                "buckets": list(_compute_lsh_buckets(signatures, constants[2])),
            }
        )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    ]


def _compute_minhash(
    hashes: np.ndarray, multipliers: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Compute a set's minimum under each permutation, in chunks that fit in the CPU cache."""
    values = hashes.astype(np.uint32)[:, None]
    signature = np.full_like(multipliers, np.iinfo(np.uint32).max)
    for start in range(0, len(values), _NGRAMS_PER_STEP):
        permuted = values[start : start + _NGRAMS_PER_STEP] * multipliers
        permuted += increments
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def _compute_lsh_buckets(
    signatures: np.ndarray, row_multipliers: np.ndarray
) -> np.ndarray:
    band_sums = (signatures.reshape(-1, *row_multipliers.shape) * row_multipliers).sum(
        axis=2
    )
    band_hashes = (band_sums >> np.uint64(64 - BAND_HASH_BITS)).astype(np.int64)
    return (
        band_hashes | np.arange(len(row_multipliers), dtype=np.int64) << BAND_HASH_BITS
    )
