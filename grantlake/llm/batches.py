"""Array helpers for operators that process Arrow batches on executors."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 1 MB of ``text`` to limit memory use."""
    for batch in batches:
        for start, end in batch_bounds_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def batch_bounds_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive batches whose ``sizes`` sum to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts, len(sizes)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays of 64-bit hashes into one hash per row."""
    combined = np.zeros_like(columns[0])
    for column in columns:
        combined = (combined ^ column) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(32)
    return combined


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: a ``vocabulary`` index per word and a word count per text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The array must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.indices.to_numpy(), counts, encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across processes."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.codes
        ]

    def ngrams(self, values: np.ndarray, n: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return per-word values as ``n`` columns with one row per n-gram, plus counts per text.

        Texts with fewer than ``n`` words are zero-padded to produce one n-gram.
        """
        lengths = np.maximum(self.counts, n)
        starts = lengths_to_offsets(lengths)[:-1]
        padded = np.zeros(lengths.sum(), values.dtype)
        padded[expand_spans(starts, self.counts)] = values
        ngram_starts = expand_spans(starts, lengths - n + 1)
        return [padded[ngram_starts + offset] for offset in range(n)], lengths - n + 1
