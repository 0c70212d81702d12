"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

No piece spans from a word into the next whitespace marker, so a text's token ids are the
concatenated ids of its chunks (marker-prefixed words). A corpus has far fewer distinct chunks than
words, and each distinct chunk is tokenized once:

1. Documents are grouped into blocks, and each block emits lookup requests for its distinct chunks.
2. The requests are shuffled to the lookup table's buckets by chunk hash. A bucket tokenizes a chunk
   on a cache miss and responds with its token ids.
3. The responses are joined back to their blocks, where dictionary codes map positions to chunks.

Even the most frequent word is requested only once per block, and no per-word rows are created. The
texts are scanned twice, for the requests and for the codes, which is cheaper than persisting either.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from grantlake.llm.batches import (
    lengths_to_offsets,
    expand_spans,
    batch_bounds_by_size,
    slice_text_batches,
)
from grantlake.llm.documents import document_id, text_or_empty
from grantlake.session import get_shuffle_partitions

WHITESPACE_MARKER = "▁"

# Appending these fields to a model proto disables its character map, dummy prefix and trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Safe delimiters: 0xFF never occurs in UTF-8, and -1 is never a token id.
_CHUNK_SEPARATOR = b"\xff"
_END_OF_IDS = -1

_ITEMS_PER_BATCH = 200_000
_MAX_CACHE_BYTES = 256 << 20
_ENTRY_OVERHEAD_BYTES = 160
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_LAYOUT_SCHEMA = (
    "block string, doc_ids array<bigint>, counts binary, codes binary, buckets binary"
)


class PieceTokenizer:
    """SentencePiece tokenizer. The model path is absolute or relative to ``TOKENIZER_DIR``."""

    def __init__(
        self, spark: SparkSession, model_file: str, block_bytes: int = 16 << 20
    ):
        model = Path(os.environ.get("TOKENIZER_DIR", ""), model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        _require_chunkable(processor)
        self._eos_id = processor.eos_id()
        self._model = spark.sparkContext.broadcast(model)
        self._block_bytes = block_bytes

    def encode(self, docs_df: DataFrame, add_eos: bool = True) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``, matching SentencePiece on the full text.

        Null text is treated as empty and yields only the EOS id. Document ids may be null or
        duplicated: every input row produces one output row. Empty input returns an empty result.
        """
        return self._encode(docs_df, add_eos, iter, _ENCODED_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``ids`` and decoded ``text`` (empty for null ids)."""
        ids_df = encoded_df.select(document_id(), encoded_df["ids"].cast("array<int>"))
        return ids_df.mapInArrow(partial(_decode_batches, self._model), _DECODED_SCHEMA)

    def round_trip(self, docs_df: DataFrame, add_eos: bool = True) -> DataFrame:
        """Run `encode` followed by `decode`, using a single Python worker per task."""
        return self._encode(
            docs_df, add_eos, partial(_decode_batches, self._model), _DECODED_SCHEMA
        )

    def _encode(
        self, docs_df: DataFrame, add_eos: bool, postprocess: Callable, schema: str
    ) -> DataFrame:
        num_buckets = get_shuffle_partitions(docs_df.sparkSession)
        eos_id = self._eos_id if add_eos else None
        builder = _BlockBuilder(self._model, self._block_bytes, num_buckets)
        # Sort so that both scans, and any retried task, build identical blocks.
        texts_df = docs_df.select(document_id(), text_or_empty()).sortWithinPartitions(
            "doc_id", "text"
        )
        responses_df = (
            texts_df.mapInArrow(
                builder.questions, "block string, bucket int, chunks binary"
            )
            .repartitionById(num_buckets, "bucket")
            .mapInArrow(
                partial(_answer, self._model), "block string, bucket int, ids binary"
            )
        )

        def assemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                list(postprocess(_reassemble_token_ids(layout, responses, eos_id)))
            )

        layouts_df = texts_df.mapInArrow(builder.layouts, _LAYOUT_SCHEMA)
        return (
            layouts_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(assemble_block, schema)
        )


class ChunkCache:
    """Token id cache for one bucket. It is cleared when over its size limit, costing only time."""

    def __init__(self, model: bytes):
        self._segmenter = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def __len__(self) -> int:
        return len(self._ids)

    def look_up(self, chunks: list[bytes]) -> np.ndarray:
        """Return the concatenated token ids of distinct chunks, ending each chunk's ids with -1."""
        if self._bytes > _MAX_CACHE_BYTES:
            self._ids, self._bytes = {}, 0
        if misses := [chunk for chunk in chunks if chunk not in self._ids]:
            for chunk, ids in zip(
                misses, self._segmenter.encode(misses, num_threads=1)
            ):
                self._ids[chunk] = array("i", [*ids, _END_OF_IDS]).tobytes()
                self._bytes += _ENTRY_OVERHEAD_BYTES + len(chunk) + 4 * len(ids)
        return np.frombuffer(b"".join(map(self._ids.get, chunks)), np.int32)


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded documents: each has ``counts[i]`` ``codes`` that index into ``chunks``."""

    name: str
    doc_ids: pa.Array
    counts: np.ndarray
    codes: np.ndarray
    chunks: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class _BlockBuilder:
    model: Broadcast
    block_bytes: int
    buckets: int

    def questions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one lookup request per block and bucket, listing the chunks to tokenize."""
        for block in self._blocks(batches):
            order = np.argsort(block.buckets, kind="stable")
            bucket_ids, starts = np.unique(block.buckets[order], return_index=True)
            payloads = map(
                _CHUNK_SEPARATOR.join, np.split(block.chunks[order], starts)[1:]
            )
            if len(bucket_ids):
                chunks = list(map(zstandard.compress, payloads))
                block_names = [block.name] * len(bucket_ids)
                yield pa.record_batch(
                    {"block": block_names, "bucket": bucket_ids, "chunks": chunks}
                )

    def layouts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per block with the metadata needed to reassemble the lookup responses."""
        for block in self._blocks(batches):
            yield pa.record_batch(
                {
                    "block": [block.name],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block.doc_ids)], block.doc_ids
                    ),
                    "counts": [_compress_ints(block.counts)],
                    "codes": [_compress_ints(block.codes)],
                    "buckets": [_compress_ints(block.buckets)],
                }
            )

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        normalize = SentencePieceProcessor(model_proto=self.model.value).normalize
        buffered, buffered_bytes, block_index = [], 0, 0
        for batch in slice_text_batches(batches):
            texts = map(normalize, batch["text"].cast(pa.binary()).to_pylist())
            chunks, counts = _split_at_markers(list(texts))
            buffered.append((pa.concat_arrays([batch["doc_id"]]), counts, chunks))
            buffered_bytes += chunks.nbytes + counts.nbytes
            if buffered_bytes >= self.block_bytes:
                yield self._block(block_index, *zip(*buffered))
                buffered = []
                buffered_bytes = 0
                block_index = block_index + 1
        if buffered:
            yield self._block(block_index, *zip(*buffered))

    def _block(
        self, block_index: int, doc_ids: Iterable, counts: Iterable, chunks: Iterable
    ) -> _Block:
        dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        pa.default_memory_pool().release_unused()
        distinct_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_chunks), np.uint64)
        # Include the chunks' digest in the name so a block can't join responses for other chunks.
        name = f"{TaskContext.get().partitionId()}-{block_index}-{xxhash.xxh3_64_hexdigest(hashes)}"
        buckets = (hashes % np.uint64(self.buckets)).astype(np.int32)
        block_doc_ids = pa.concat_arrays(doc_ids)
        codes = dict_encoded.indices.to_numpy()
        return _Block(
            name, block_doc_ids, np.concatenate(counts), codes, distinct_chunks, buckets
        )


def _require_chunkable(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if WHITESPACE_MARKER not in pieces or any(
        WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces
    ):
        raise ValueError("this model's pieces can cross whitespace markers")


def _split_at_markers(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts before each run of markers; return the chunks and per-text counts.

    A run stays in one chunk with the following word, since a piece may contain several markers.
    """
    joined = b"".join(texts)
    marker = WHITESPACE_MARKER.encode()
    data = np.frombuffer(joined, np.uint8)
    text_offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    marker_pos = np.flatnonzero(data[:-2] == marker[0])
    marker_pos = marker_pos[
        (data[marker_pos + 1] == marker[1]) & (data[marker_pos + 2] == marker[2])
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_pos] = True
    is_boundary[marker_pos + len(marker)] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)]
    chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
    return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))


def _answer(
    model: Broadcast, questions: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = ChunkCache(model.value)
    for batch in questions:
        payloads = (zstandard.decompress(chunks.as_py()) for chunks in batch["chunks"])
        ids = [
            _compress_ints(cache.look_up(chunks.split(_CHUNK_SEPARATOR)))
            for chunks in payloads
        ]
        yield pa.record_batch(
            {"block": batch["block"], "bucket": batch["bucket"], "ids": ids}
        )


def _reassemble_token_ids(
    layout: pa.Table, responses: pa.Table, eos_id: int | None
) -> Iterator[pa.RecordBatch]:
    if len(layout) != 1:
        raise RuntimeError(
            "the documents changed between their two readings; store them first"
        )
    counts, codes, buckets = (
        _decompress_ints(layout[name][0]) for name in ("counts", "codes", "buckets")
    )
    ids = np.concatenate(
        [
            np.empty(0, np.int32),
            *map(_decompress_ints, responses.sort_by("bucket")["ids"]),
        ]
    )
    # Responses list the block's chunks in bucket order, so map each code to its position there.
    response_index = np.argsort(np.argsort(buckets, kind="stable"))
    ends = np.flatnonzero(ids == _END_OF_IDS)
    lengths = (np.diff(ends, prepend=-1) - 1)[response_index]
    starts = ends[response_index] - lengths

    doc_ids = layout["doc_ids"][0].values
    doc_offsets = lengths_to_offsets(counts)
    for start, stop in batch_bounds_by_size(counts + 1, _ITEMS_PER_BATCH):
        batch_codes = codes[doc_offsets[start] : doc_offsets[stop]]
        values = ids[expand_spans(starts[batch_codes], lengths[batch_codes])]
        offsets = lengths_to_offsets(lengths[batch_codes])[
            lengths_to_offsets(counts[start:stop])
        ]
        if eos_id is not None:
            values = np.insert(values, offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
        id_lists = pa.ListArray.from_arrays(offsets, values)
        yield pa.record_batch({"doc_id": doc_ids[start:stop], "ids": id_lists})


def _decode_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode = SentencePieceProcessor(model_proto=model.value).decode
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, stop in batch_bounds_by_size(lengths, _ITEMS_PER_BATCH):
            sub_batch = batch.slice(start, stop - start)
            split_points = lengths_to_offsets(lengths[start:stop])[1:-1]
            texts = map(
                decode, np.split(sub_batch["ids"].flatten().to_numpy(), split_points)
            )
            yield sub_batch.append_column("text", pa.array(texts, pa.string()))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers >= -1, byte-shuffling first to group the mostly zero high bytes."""
    return zstandard.compress(
        (values + 1).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), "<i4") - 1
