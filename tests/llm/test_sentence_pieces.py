import hashlib
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from grantlake.llm.queries import SENTENCEPIECE_MODEL, compute_round_trip_digests
from grantlake.llm.sentence_pieces import ChunkCache, PieceTokenizer
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support.tables import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL).read_bytes()


def corpus():
    rng = random.Random(5)
    fragments = [*"  ▁\n\r\té😀▂;", "  ", " " * 19, "the", "<s>", "</s>"]
    fuzzed_texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(500)]
    return (
        list(enumerate(fuzzed_texts + [prose(n) for n in range(50)])) + edge_case_rows()
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_encode_and_decode_match_sentencepiece(spark, model, block_bytes):
    processor = SentencePieceProcessor(model_proto=model)
    tokenizer = PieceTokenizer(spark, SENTENCEPIECE_MODEL, block_bytes)
    # Add documents long enough to split a partition into multiple blocks.
    rows = corpus() + [(-n, prose(n, 200_000)) for n in (1, 2)] * (block_bytes == 1)
    encoded_rows = [
        (row[0], processor.encode(row[1] or "", add_eos=True)) for row in rows
    ]
    expected = [(doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded_rows]
    assert_rows_equal(
        tokenizer.decode(tokenizer.encode(make_documents(spark, rows))), expected
    )


def test_round_trip_digests_match_sentencepiece(spark, model):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text, *_ in corpus():
        ids = processor.encode(text or "", add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(serialized_ids),
                sha256_hex(processor.decode(ids)),
            )
        )
    assert_rows_equal(
        compute_round_trip_digests(make_documents(spark, corpus())), expected
    )


def test_cache_stores_each_chunk_once(model):
    cache = ChunkCache(model)
    chunks = [word.encode() for word in ("▁the", "▁", "▁▁cat\n")]
    first_lookup = cache.look_up(chunks).tolist()
    assert (
        cache.look_up(chunks[:1]).tolist() == first_lookup[: first_lookup.index(-1) + 1]
    )
    assert len(cache) == first_lookup.count(-1) == 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    tokenizer = PieceTokenizer(spark, SENTENCEPIECE_MODEL)
    encoded_df = tokenizer.encode(make_documents(spark, rows), add_eos=False)
    assert_rows_equal(
        tokenizer.decode(encoded_df), [(doc_id, [], "") for doc_id, _ in rows]
    )


def test_null_ids_decode_to_empty_string(spark):
    encoded_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS array<int>) AS ids")
    assert collect_tuples(
        PieceTokenizer(spark, SENTENCEPIECE_MODEL).decode(encoded_df)
    ) == [(1, None, "")]
