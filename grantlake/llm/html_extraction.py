"""Main-text extraction with a linear-chain conditional random field (CRF) over leaf blocks.

A page is a sequence of blocks, each labeled as main text or boilerplate. The CRF scores each block
on its text and its ancestors' tags and attributes. It also scores label transitions, so a short
paragraph inside an article is kept while a long sentence inside a footer is dropped.

The model is trained on a bounded sample. Extraction processes whole pages and needs no shuffle.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, xxhash64

from grantlake.llm.chain_crf import ChainCrf
from grantlake.llm.documents import text_or_empty
from grantlake.llm.html_blocks import extract_block_features, extract_leaf_blocks
from grantlake.llm.page_labels import has_article_markup, auto_label_pages

_MAX_TRAINING_PAGE_BYTES = 200_000

# Also used to generate training pages, so a crawl with no article markup still yields a model.
_PLACEHOLDER_PAGE = "<article>" + "".join(
    f"<p>{'Some text. ' * n}" for n in (20, 6, 45, 2, 30, 12)
)


def sample_training_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Deterministically sample up to ``max_pages`` distinct pages of at most 200 kB each."""
    html_hash = xxhash64("html")
    eligible_df = pages.filter(octet_length("html") <= _MAX_TRAINING_PAGE_BYTES)
    sampled_hashes_df = (
        eligible_df.select(html_hash.alias("lot"))
        .distinct()
        .orderBy("lot")
        .limit(max_pages)
    )
    return eligible_df.filter(
        html_hash <= sampled_hashes_df.agg(F.max("lot")).first()[0]
    ).dropDuplicates(["html"])


def fit_extractor(labeled_df: DataFrame, max_pages: int = 2000) -> ChainCrf:
    """Train on pages with ``html`` and ``main_text``, sampled by `sample_training_pages`.

    A block is labeled as main text if it matches a line of ``main_text``, in order. A null
    ``main_text`` is treated as empty.
    """
    return _fit_crf(
        sample_training_pages(labeled_df.select("html", "main_text"), max_pages)
    )


def bootstrap_extractor(
    pages: DataFrame, max_pages: int = 250, layouts: int = 4
) -> ChainCrf:
    """Train on a sample of pages auto-labeled from their article markup; see `page_labels`."""
    article_pages_df = sample_training_pages(
        pages.select("html").filter(has_article_markup()), max_pages
    )
    placeholder_df = pages.sparkSession.range(1).select(
        lit(_PLACEHOLDER_PAGE).alias("html")
    )
    return _fit_crf(
        auto_label_pages(article_pages_df, layouts).union(
            auto_label_pages(placeholder_df, max_pages)
        )
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` (one block per line) for each row.

    Null, empty and text-free pages yield an empty string, and malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, so ids and URLs may be null or duplicated.
    Empty input returns an empty DataFrame.
    """
    input_df = pages.select("page_id", "url", text_or_empty("html"))
    return input_df.mapInArrow(partial(_extract_text_batches, model), input_df.schema)


def _fit_crf(labeled_df: DataFrame) -> ChainCrf:
    schema = "chain array<struct<features: string, label: boolean>>"
    features_df = labeled_df.select("html", text_or_empty("main_text")).mapInArrow(
        _featurize_batches, schema
    )
    chains = sorted(row.chain for row in features_df.collect())
    return ChainCrf.fit(
        [[(features.split(), label) for features, label in chain] for chain in chains]
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["text"].to_pylist()
        ):
            blocks = extract_leaf_blocks(html)
            texts = [block.text for block in blocks]
            matcher = SequenceMatcher(
                None, texts, main_text.split("\n"), autojunk=False
            )
            main_indices = {
                start + offset
                for start, _, size in matcher.get_matching_blocks()
                for offset in range(size)
            }
            chain = [
                {
                    "features": " ".join([*sorted(ancestry), *block_features]),
                    "label": index in main_indices,
                }
                for index, (ancestry, block_features) in enumerate(
                    extract_block_features(blocks)
                )
            ]
            if chain:
                yield pa.record_batch({"chain": [chain]})


def _extract_text_batches(
    model: ChainCrf, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_score = lru_cache(maxsize=1 << 16)(model.score)

    def extract_page_text(html: pa.StringScalar) -> str:
        blocks = extract_leaf_blocks(html.as_py())
        scores = [
            cached_score(ancestry) + cached_score(block_features)
            for ancestry, block_features in extract_block_features(blocks)
        ]
        return "\n".join(
            block.text for block in compress(blocks, model.best_labels(scores))
        )

    for batch in batches:
        texts = pa.array(map(extract_page_text, batch["text"]), pa.string())
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
