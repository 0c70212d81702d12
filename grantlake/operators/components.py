"""Connected components by randomised contraction.

In each iteration, every node merges into the lowest-hash node it is known to be connected to. This
removes a constant fraction of the nodes regardless of graph shape, so even a long chain converges
in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis"). Each task first resolves its own links locally, which collapses high-degree nodes
immediately.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from grantlake.operators.joins import salted_lookup
from grantlake.session import materialize

_LINKS_PER_CHUNK = 1_000_000


def with_components(
    nodes: DataFrame,
    node_col: str,
    links: DataFrame,
    links_per_task: int = _LINKS_PER_CHUNK,
) -> DataFrame:
    """Add a ``component`` column holding the id of a representative node of each component.

    ``nodes`` must be unique on ``node_col``. ``links`` has the columns ``a`` and ``b``; links are
    undirected and may contain duplicates. The result is checkpointed.
    """
    merges = [_merge_step(links, 0)]
    while link_count := (links := _build_root_links(merges[-1])).count():
        # Full chunks contract the most nodes, so use fewer partitions as the graph shrinks.
        merges.append(
            _merge_step(
                links.coalesce(math.ceil(link_count / links_per_task)), len(merges)
            )
        )

    components = _compose_merges([merge.drop("roots") for merge in merges]).toDF(
        node_col, "component"
    )
    return materialize(
        nodes.join(components, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node index to the lowest index in its component, using in-memory union-find."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _merge_step(links: DataFrame, iteration: int) -> DataFrame:
    """Find each node's ``roots`` (at most one per chunk) and the lowest-hash one as ``target``."""
    hashes = (
        xxhash64(lit(iteration), endpoint).alias(f"hash_{endpoint}")
        for endpoint in "ab"
    )
    node_type = dict(links.dtypes)["a"]
    return materialize(
        links.filter(col("a") != col("b"))
        .select("a", "b")
        # Sort so that chunk boundaries are deterministic across task retries.
        .sortWithinPartitions("a", "b")
        .select("*", *hashes)
        .mapInArrow(
            _find_roots_by_chunk,
            f"node {node_type}, root {node_type}, root_hash bigint",
        )
        .groupBy("node")
        .agg(
            F.min(struct("root_hash", "root"))["root"].alias("target"),
            collect_set("root").alias("roots"),
        )
    )


def _build_root_links(merge: DataFrame) -> DataFrame:
    multi_root_nodes = merge.filter(size("roots") > 1)
    return multi_root_nodes.select(
        explode("roots").alias("a"), col("target").alias("b")
    )


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Map the original nodes to components by joining the merges in reverse, smallest first."""
    components = merges[-1]
    for merge in reversed(merges[:-1]):
        resolved = salted_lookup(
            merge, components.toDF("target", "component"), ["target"]
        )
        components = resolved.select("node", coalesce("component", "target"))
    return components


def _find_roots_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _LINKS_PER_CHUNK:
            yield _find_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_roots(pa.Table.from_batches(chunk))


def _find_roots(links: pa.Table) -> pa.RecordBatch:
    """Map each node in ``links`` to the connected node with the lowest hash."""
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([links["hash_a"], links["hash_b"]])
    hash_order = np.argsort(hashes)
    a, b = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
    roots = hash_order[find_component_roots(a, b, len(hashes))]
    columns = [
        endpoints.dictionary.take(hash_order),
        endpoints.dictionary.take(roots),
        hashes[roots],
    ]
    return pa.record_batch(columns, names=["node", "root", "root_hash"])
