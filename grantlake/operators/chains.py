"""Distributed traversal of forward-linked chains, such as pages that each hold the next offset.

Positions are bucketed into fixed-size blocks, and each block is traversed from every position at
which a link enters it. The traversals form shorter chains, which are resolved recursively with
larger blocks. No task processes a whole chain, and billions of positions need only three levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_remove,
    col,
    collect_list,
    element_at,
    explode,
    shiftright,
    sort_array,
    struct,
    when,
)

from grantlake.session import materialize

BLOCK_BITS = 12


def find_reachable_positions(
    links: DataFrame, key: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return each key's ``position`` values that are reachable from position 0, excluding 0.

    ``links`` must be materialized and contain the key, ``position`` and a greater ``target``, with
    at most one link per key and position.
    """
    return _find_reachable_by_block(
        links.filter(col("position") >= 0), key, block_bits, block_bits
    )


def _find_reachable_by_block(
    links: DataFrame, key: str, bits: int, bits_per_level: int
) -> DataFrame:
    origins = links.filter(col("position") == 0).select(key, "position")
    cross_block_links = links.filter(_block("position", bits) != _block("target", bits))
    starts = origins
    if not cross_block_links.isEmpty():
        candidates = origins.union(cross_block_links.select(key, "target")).distinct()
        skip_links = _traverse_blocks(links, candidates, key, bits).select(
            key, "position", array_max("visited").alias("target")
        )
        skip_links = materialize(skip_links).filter(col("target").isNotNull())
        starts = origins.union(
            _find_reachable_by_block(
                skip_links, key, bits + bits_per_level, bits_per_level
            )
        )
    return _traverse_blocks(links, starts, key, bits).select(
        key, explode("visited").alias("position")
    )


def _traverse_blocks(
    links: DataFrame, starts: DataFrame, key: str, bits: int
) -> DataFrame:
    """Return the positions ``visited`` from each start until its chain ends or leaves the block."""

    def extend_path(path: Column, link: Column) -> Column:
        is_next_link = link["position"] == element_at(path, -1)
        return when(is_next_link, array_append(path, link["target"])).otherwise(path)

    block = _block("position", bits).alias("block")
    links_by_block = links.groupBy(key, block).agg(
        sort_array(collect_list(struct("position", "target"))).alias("links")
    )
    path = aggregate("links", array("position"), extend_path)
    return (
        starts.select(key, "position", block)
        .join(links_by_block, [key, "block"])
        .select(key, "position", array_remove(path, col("position")).alias("visited"))
    )


def _block(position_col: str, bits: int) -> Column:
    return shiftright(position_col, min(bits, 63))
