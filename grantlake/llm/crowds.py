"""Prune candidates from oversized MinHash buckets without affecting similarity results.

A template or boilerplate passage can put millions of distinct texts into one MinHash bucket, far
too many to compare pairwise. An n-gram that occurs in only one candidate is *exclusive*: it adds to
that text's set size but not to any intersection. Document frequencies therefore resolve most pairs:

- A text with too many exclusive n-grams cannot be similar to any other candidate.
- Texts with the same set size that differ only in exclusive n-grams are *equivalent*. They are
  equally similar to every other candidate, so a single *proxy* is compared on behalf of the group.

Counts are partially aggregated before the shuffle and n-grams are never used as a join key, so
frequent n-grams do not cause skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, when, zeroifnull

from grantlake.llm.batches import slice_text_batches
from grantlake.llm.minhash import build_ngram_sets
from grantlake.operators.joins import salted_lookup
from grantlake.session import stash

_EQUIVALENCE_KEY = ["ngrams", "shared", "fingerprint"]


def assign_proxies(
    candidates: DataFrame, ngram_words: int, threshold: float
) -> DataFrame:
    """Assign a ``proxy`` to each ``node`` that could be similar to another candidate.

    Each input node has a ``text``, a row count (``copies``), and the size (``ngrams``) and
    ``fingerprint`` of its n-gram set. In the output, ``twin_links`` is the row count of the other
    equivalent nodes if their similarity meets the threshold, and 0 otherwise. ``stands_for`` is the
    number of rows a proxy represents, and 0 for all other nodes.
    """
    shared_count = col("ngrams") - zeroifnull("private")
    shared_fingerprint = col("fingerprint").bitwiseXOR(
        zeroifnull("private_fingerprint")
    )
    pruned_df = stash(
        candidates.join(
            _summarize_exclusive_ngrams(candidates, ngram_words), "node", "left"
        )
        .withColumns({"shared": shared_count, "fingerprint": shared_fingerprint})
        .filter(col("shared") / col("ngrams") >= threshold)
        .select("node", "copies", *_EQUIVALENCE_KEY)
    )
    groups = pruned_df.groupBy(_EQUIVALENCE_KEY).agg(
        F.min("node").alias("proxy"), F.sum("copies").alias("rows")
    )
    meets_threshold = col("shared") / (2 * col("ngrams") - col("shared")) >= threshold
    return salted_lookup(pruned_df, groups, _EQUIVALENCE_KEY).select(
        "node",
        "proxy",
        when(col("node") == col("proxy"), col("rows")).otherwise(0).alias("stands_for"),
        when(meets_threshold, col("rows") - col("copies"))
        .otherwise(0)
        .alias("twin_links"),
    )


def propagate_proxy_links(proxy_assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the ``crowd_links`` count of each proxy ``a`` to every node it represents.

    In the output, each node ``a`` with nonzero ``links`` is connected to its proxy ``b``, either
    directly or through a text that is similar to both.
    """
    links_per_proxy = (
        edges.filter(col("crowd_links") > 0)
        .groupBy(col("a").alias("proxy"))
        .agg(F.sum("crowd_links").alias("crowd_links"))
    )
    total_links = col("twin_links") + zeroifnull("crowd_links")
    return (
        salted_lookup(proxy_assignments, links_per_proxy, ["proxy"])
        .select(
            col("node").alias("a"), col("proxy").alias("b"), total_links.alias("links")
        )
        .filter(col("links") > 0)
    )


def _summarize_exclusive_ngrams(candidates: DataFrame, ngram_words: int) -> DataFrame:
    """Count and fingerprint the n-grams that are exclusive to each node."""
    return (
        candidates.select("node", "text")
        .mapInArrow(partial(_explode_ngrams, ngram_words), "node bigint, ngram bigint")
        .groupBy("ngram")
        .agg(F.min("node").alias("node"), count("*").alias("owners"))
        .filter(col("owners") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"), bit_xor("ngram").alias("private_fingerprint"))
    )


def _explode_ngrams(
    ngram_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ngram_sets = build_ngram_sets(batch["text"], ngram_words)
        node_ids = np.repeat(batch["node"].to_numpy(), list(map(len, ngram_sets)))
        yield pa.record_batch(
            {"node": node_ids, "ngram": np.concatenate(ngram_sets).view(np.int64)}
        )
