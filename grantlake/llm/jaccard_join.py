"""Near-duplicate detection by a self-join on the Jaccard similarity of word n-gram sets.

1. Documents with identical sets collapse into one node, so duplicates add no further work.
2. Nodes are shuffled by MinHash band. Singleton buckets are dropped, as are buckets with the same
   members as a bucket from an earlier band.
3. The remaining buckets are joined to their members' texts. A hot bucket is reduced to a few
   proxies; see `crowds`. A bucket that is still large is split into slices, and each pair of
   slices forms a bounded-size tile that any task can process.
4. Each tile verifies the pairs that share no earlier band against their full, unhashed n-gram
   sets. Every candidate pair is therefore verified exactly once, regardless of bucket size.
5. Instead of pairs, a tile emits one row per linked node, with its link count and one node it is
   connected to. The connected components of these edges are the duplicate clusters.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from grantlake.llm.batches import Words
from grantlake.llm.crowds import assign_proxies, propagate_proxy_links
from grantlake.llm.documents import document_key, text_or_empty, with_document_key
from grantlake.llm.minhash import BAND_HASH_BITS, Banding, compute_signatures
from grantlake.operators.components import find_component_roots, with_components
from grantlake.operators.joins import salted_lookup
from grantlake.session import stash

_NGRAMS_PER_MATMUL = 4096
_NODE_COLUMNS = ("node", "copies", "ngrams", "fingerprint", "buckets")
_LINKS_SCHEMA = "a bigint, b bigint, links bigint, crowd_links bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tuning parameters for the join.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it is higher for more
    similar pairs. The slice sizes bound memory per tile and never affect the result. A bucket with
    more than ``crowd_documents`` distinct texts is hot, and is reduced to proxies at equal recall.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0
    crowd_documents: int = 512
    slice_documents: int = 512
    slice_ngrams: int = 400_000

    @property
    def banding(self) -> Banding:
        """Return the LSH bands and rows per band that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of these links. Its ``class_id`` is its smallest
    ``doc_id``, with nulls sorting last, and exactly one row with that id is kept.

    Words are compared without normalization. A text shorter than one n-gram matches only texts with
    the same words, so null, empty and whitespace-only texts are duplicates of each other. Identical
    rows also count as duplicates. Empty input returns an empty DataFrame.
    """
    return _cluster_documents(docs, config).select(
        "identity.doc_id",
        col("leader.identity.doc_id").alias("class_id"),
        "n_links",
        (col("row") == col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that `find_near_duplicates` keeps for each cluster, with all its columns."""
    duplicates_df = _cluster_documents(docs, config).where(
        col("identity") != col("leader.identity")
    )
    canonical_df = with_document_key(docs).join(
        stash(duplicates_df.select("identity")), "identity", "left_anti"
    )
    return canonical_df.dropDuplicates(["identity"]).select("document.*")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each ``row`` id with its ``identity``, ``n_links`` and canonical row (``leader``)."""
    signatures_df = compute_signatures(
        docs, config.ngram_words, config.banding, config.seed
    )
    signatures_df = stash(
        signatures_df.withColumn("row", monotonically_increasing_id())
    )
    sort_key = struct(isnull("identity.doc_id").alias("anonymous"), "identity", "row")
    nodes_df = stash(
        signatures_df.groupBy("digest", "fingerprint", "ngrams").agg(
            F.min(sort_key).alias("senior"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    ).withColumn("node", col("senior.row"))

    candidates_df = stash(_find_candidates(docs, nodes_df, config), bulky=True)
    clusters_df = _build_clusters(nodes_df, _links(candidates_df, config))
    return salted_lookup(
        signatures_df.select("row", "identity", "digest"), clusters_df, ["digest"]
    )


def _find_candidates(
    docs: DataFrame, nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a bucket, with those buckets (``places``) and their ``text``."""
    bands_df = nodes_df.select("node", "ngrams", explode("buckets").alias("bucket"))
    candidate_nodes_df = nodes_df.select("senior.identity", *_NODE_COLUMNS).join(
        _collect_node_buckets(bands_df, config), "node"
    )
    texts_df = docs.select(document_key(), text_or_empty())
    return (
        texts_df.join(candidate_nodes_df, "identity")
        .dropDuplicates(["identity"])
        .drop("identity")
    )


def _links(candidates_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges from node ``a`` to a connected node ``b``, with partial ``links`` for ``a``."""

    def is_hot_bucket(bucket: Column) -> Column:
        return bucket["members"] > config.crowd_documents

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config)

    flagged_df = candidates_df.withColumn("crowded", exists("places", is_hot_bucket))
    hot_nodes_df = flagged_df.where("crowded")
    regular_nodes_df = flagged_df.where(~col("crowded"))
    proxy_assignments_df = stash(
        assign_proxies(hot_nodes_df, config.ngram_words, config.threshold)
    )

    # Hot buckets keep only their proxies. Every node stays in its other buckets, so it is still
    # compared with nodes that are not in any hot bucket.
    proxies_df = hot_nodes_df.join(
        proxy_assignments_df.where(col("stands_for") > 0), "node", "left_semi"
    )
    proxy_buckets_df = proxies_df.select(
        "node", "ngrams", inline(F.filter("places", is_hot_bucket))
    )
    proxy_buckets_df = _collect_node_buckets(
        stash(proxy_buckets_df.select("node", "ngrams", "bucket")), config
    )
    proxy_info_df = proxy_assignments_df.join(
        proxy_buckets_df.withColumnRenamed("places", "thinned"), "node", "left"
    )
    regular_buckets = F.filter("places", lambda bucket: ~is_hot_bucket(bucket))
    rebucketed_df = hot_nodes_df.join(proxy_info_df, "node", "left").withColumn(
        "places", concat(regular_buckets, coalesce("thinned", array()))
    )
    tiles_df = _assign_tiles(
        regular_nodes_df.unionByName(rebucketed_df, allowMissingColumns=True)
    )
    edges_df = stash(
        tiles_df.groupBy("bucket", "left", "right").applyInArrow(verify, _LINKS_SCHEMA)
    )
    return edges_df.drop("crowd_links").union(
        stash(propagate_proxy_links(proxy_assignments_df, edges_df))
    )


def _assign_tiles(bucketed_df: DataFrame) -> DataFrame:
    """Hash each node to one slice per bucket and replicate it to every tile with that slice."""
    proxy_weight = zeroifnull("stands_for").alias("stands_for")
    return (
        bucketed_df.select(
            "node", "copies", "crowded", proxy_weight, "buckets", "text", "places"
        )
        .select("*", inline("places"))
        .withColumn("slice", pmod(xxhash64("node", "bucket"), "slices"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"left": least("slice", "other"), "right": greatest("slice", "other")}
        )
        .drop("places", "members", "slices", "other")
    )


def _collect_node_buckets(bands_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Collect each node's buckets from `_find_shared_buckets`, at most one per band."""
    return (
        salted_lookup(
            bands_df.drop("ngrams"), _find_shared_buckets(bands_df, config), ["bucket"]
        )
        .where(col("slices").isNotNull())
        .groupBy("node")
        .agg(collect_list(struct("bucket", "members", "slices")).alias("places"))
    )


def _find_shared_buckets(bands_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the first bucket for each distinct set of two or more members, with its slice count."""
    required_slices = greatest(
        col("members") / config.slice_documents, col("ngrams") / config.slice_ngrams
    )
    return (
        bands_df.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            F.sum("ngrams").alias("ngrams"),
            bit_xor(xxhash64("node")).alias("membership"),
        )
        .where(col("members") > 1)
        .groupBy("members", "ngrams", "membership")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket", "members", least(ceil(required_slices), "members").alias("slices")
        )
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return each linked node ``a`` with a connected node ``b`` and its ``links`` in this tile.

    Two hot-bucket nodes are compared only if both are proxies. Those matches are counted separately
    in ``crowd_links``.
    """
    left_rows = np.flatnonzero(tile["slice"].to_numpy() == tile["left"][0].as_py())
    right_rows = np.flatnonzero(tile["slice"].to_numpy() == tile["right"][0].as_py())
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    earlier_buckets = buckets[:, : tile["bucket"][0].as_py() >> BAND_HASH_BITS]
    pair_mask = ~(
        earlier_buckets[left_rows, None] == earlier_buckets[None, right_rows]
    ).any(axis=2)
    is_hot = tile["crowded"].to_numpy()
    proxy_weights = tile["stands_for"].to_numpy()
    is_proxy_pair = np.outer(
        proxy_weights[left_rows] > 0, proxy_weights[right_rows] > 0
    )
    pair_mask &= is_proxy_pair | ~np.outer(is_hot[left_rows], is_hot[right_rows])
    if tile["left"][0] == tile["right"][0]:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        texts = tile["text"].combine_chunks()
        pair_mask &= (
            _compute_jaccard_matrix(texts, left_rows, right_rows, config.ngram_words)
            >= config.threshold
        )

    left_matches, right_matches = np.nonzero(pair_mask)
    src = left_rows[left_matches]
    dst = right_rows[right_matches]

    def sum_neighbor_weights(weights: np.ndarray, edge_mask: np.ndarray) -> np.ndarray:
        endpoints = np.stack([src[edge_mask], dst[edge_mask]])
        return np.bincount(
            endpoints.ravel(), weights[endpoints[::-1].ravel()], len(tile)
        ).astype(np.int64)

    node_ids = tile["node"].to_numpy()
    is_proxy_edge = is_hot[src] & is_hot[dst]
    link_counts = sum_neighbor_weights(tile["copies"].to_numpy(), ~is_proxy_edge)
    proxy_link_counts = sum_neighbor_weights(proxy_weights, is_proxy_edge)
    root_ids = node_ids[find_component_roots(src, dst, len(tile))]
    edges = pa.table(
        {
            "a": node_ids,
            "b": root_ids,
            "links": link_counts,
            "crowd_links": proxy_link_counts,
        }
    )
    return edges.filter(link_counts + proxy_link_counts > 0)


def _compute_jaccard_matrix(
    texts: pa.Array, left_rows: np.ndarray, right_rows: np.ndarray, ngram_words: int
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity of texts at ``left_rows`` and ``right_rows``."""
    words = Words.of(texts)
    word_columns, ngram_counts = words.ngrams(
        words.codes.astype(np.int64) + 1, ngram_words
    )
    radix = len(words.vocabulary) + 1
    ngram_codes = reduce(
        lambda prefix, word: pd.factorize(prefix * radix + word)[0], word_columns
    )
    postings = np.sort(
        pd.unique(
            ngram_codes * len(texts) + np.repeat(np.arange(len(texts)), ngram_counts)
        )
    )
    ngram_ids, doc_indices = np.divmod(postings, len(texts))
    set_sizes = np.bincount(doc_indices)

    # Only n-grams in multiple texts can be in an intersection. Multiply in chunks to bound memory.
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    chunk_ids, column_indices = np.divmod(
        pd.factorize(ngram_ids[is_shared])[0], _NGRAMS_PER_MATMUL
    )
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    intersection_sizes = np.zeros((len(left_rows), len(right_rows)))
    for chunk_docs, chunk_columns in zip(
        np.split(doc_indices[is_shared], split_points),
        np.split(column_indices, split_points),
    ):
        incidence = np.zeros((len(texts), chunk_columns.max(initial=0) + 1), np.float32)
        incidence[chunk_docs, chunk_columns] = 1
        intersection_sizes += incidence[left_rows] @ incidence[right_rows].T
    return intersection_sizes / (
        set_sizes[left_rows, None] + set_sizes[None, right_rows] - intersection_sizes
    )


def _build_clusters(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Map each n-gram set's ``digest`` to its cluster's ``leader`` and its per-row ``n_links``."""
    link_counts_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats_df = nodes_df.join(link_counts_df, "node", "left").select(
        "node",
        "digest",
        "senior",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    components_df = with_components(node_stats_df, "node", edges_df)
    canonical_df = components_df.groupBy("component").agg(
        F.min("senior").alias("leader")
    )
    return salted_lookup(components_df, canonical_df, ["component"]).select(
        "digest", "leader", "n_links"
    )
