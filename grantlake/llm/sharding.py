"""Range-partition documents into shards of equal byte size using histogram sort.

Before any text is shuffled, a histogram pass counts the exact bytes below a set of probe keys. Any
boundary whose nearest probe is outside the tolerance is refined with finer probes in the next pass.
Each pass reads only a key and a size per document; the texts are shuffled once, after all
boundaries have converged.

Each shard is subdivided into parts, so that even a few shards can use the whole cluster. The
histogram also counts rows, which gives each part's starting slot without an extra pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from grantlake.llm.documents import document_id, text_or_empty
from grantlake.llm.ranges import array_literal, find_range_index
from grantlake.session import get_shuffle_partitions, stash

_PROBES_PER_BIN = 32
_ID_BITS = 24

# Allowed boundary error as a fraction of a part's size. It is loose as parts only balance tasks.
_PART_TOLERANCE = 0.1


@dataclass(frozen=True, order=True)
class RangeBoundary:
    """A boundary key with the exact byte and row counts of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


@dataclass(frozen=True)
class _Bin:
    """A histogram bin covering the half-open key range ``[start.key, end.key)``."""

    start: RangeBoundary
    end: RangeBoundary

    @property
    def width(self) -> int:
        return self.end.key - self.start.key

    def probes(self) -> list[int]:
        return [
            self.start.key + self.width * i // _PROBES_PER_BIN
            for i in range(_PROBES_PER_BIN)
        ]

    def nearest(self, target: float) -> RangeBoundary:
        return min(
            self.start, self.end, key=lambda edge: abs(edge.bytes_below - target)
        )


def content_sort_key(seed: int = 0) -> Column:
    """Build a pseudorandom sort key from the text hash, with the id hash as a tiebreaker.

    Duplicate texts sort together and share a shard, unless balancing puts a boundary between them.
    """
    text_bits = shiftleft(xxhash64(lit(seed), text_or_empty()), _ID_BITS)
    id_bits = shiftrightunsigned(xxhash64(lit(seed), document_id()), 64 - _ID_BITS)
    return text_bits.bitwiseOR(id_bits)


def shard_documents(
    docs_df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``size``, ``shard`` and ``slot``.

    Shards are contiguous ranges of the integer ``key``, which defaults to `content_sort_key`.
    ``slot`` is the zero-based row index within a shard, in key order. ``size`` is the text's UTF-8
    byte length plus 1, so null text has size 1. Each shard's size is within ``tolerance`` of an
    even split, or as close as possible without splitting a key.

    Null keys are treated as 0. Rows with equal keys, such as duplicates, share a shard and get
    consecutive slots by id and text. Some shards are empty if there are too few rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = docs_df.select(
        struct("*").alias("document"),
        zeroifnull((content_sort_key() if key is None else key).cast("bigint")).alias(
            "key"
        ),
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
    )
    parts_per_shard = math.ceil(
        get_shuffle_partitions(docs_df.sparkSession) / num_shards
    )
    boundaries = _find_part_boundaries(
        stash(keyed_df.select("key", "size")), num_shards, parts_per_shard, tolerance
    )

    # A boundary past the maximum bigint has no rows above it and can be dropped.
    boundary_keys = [boundary.key for boundary in boundaries if boundary.key < 2**63]
    rows_below = array_literal(
        [0, *(boundary.rows_below for boundary in boundaries)], "bigint"
    )
    assigned_df = keyed_df.withColumn(
        "part", find_range_index(col("key"), boundary_keys, "bigint")
    )
    shuffled_df = assigned_df.repartitionById(num_shards * parts_per_shard, "part")
    shard = floor(col("part") / parts_per_shard).cast("int")
    first_slot = get(rows_below, "part") - get(rows_below, shard * parts_per_shard)
    part_window = Window.partitionBy("part").orderBy(
        "key", "document.doc_id", F.hash("document.text")
    )
    slot = first_slot + row_number().over(part_window) - 1
    return shuffled_df.select(
        "document", "size", shard.alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` to a new directory without another shuffle.

    Reading the Parquet files of a ``shard=N`` directory in name order yields rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_range_boundaries(
    sizes_df: DataFrame, quantiles: Sequence[tuple[float, float]]
) -> list[RangeBoundary]:
    """Find a boundary for each ``(quantile, max_error)`` pair, both as fractions of total bytes.

    ``sizes_df`` must have ``key`` and ``size`` columns. The bytes below each boundary are within
    ``max_error`` of its quantile, unless that would require splitting a key. Each pass narrows a
    bin's key range by a factor of 32.
    """
    totals_df = sizes_df.agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    min_key, max_key, total_bytes, row_count = totals_df.first()
    if not row_count:
        return [RangeBoundary(0, 0, 0)] * len(quantiles)
    full_range = _Bin(
        RangeBoundary(min_key, 0, 0), RangeBoundary(max_key + 1, total_bytes, row_count)
    )
    max_errors = {
        quantile * total_bytes: max_error * total_bytes
        for quantile, max_error in quantiles
    }
    bins = dict.fromkeys(max_errors, full_range)

    def needs_refinement(target: float) -> bool:
        error = abs(bins[target].nearest(target).bytes_below - target)
        return error > max_errors[target] and bins[target].width > 1

    while targets := list(filter(needs_refinement, bins)):
        sub_bins = _compute_histogram(sizes_df, {bins[target] for target in targets})
        for target in targets:
            bins[target] = next(
                b for b in sub_bins[bins[target]] if b.end.bytes_below >= target
            )
    return [
        bins[quantile * total_bytes].nearest(quantile * total_bytes)
        for quantile, _ in quantiles
    ]


def _find_part_boundaries(
    sizes_df: DataFrame, num_shards: int, parts_per_shard: int, tolerance: float
) -> list[RangeBoundary]:
    """Return the boundaries between all parts. Shard boundaries don't depend on the inner ones."""
    num_parts = num_shards * parts_per_shard
    max_part_error = _PART_TOLERANCE / num_parts
    max_shard_error = tolerance / 2 / num_shards
    quantiles = [
        (i / num_parts, max_part_error if i % parts_per_shard else max_shard_error)
        for i in range(num_parts + 1)
    ]
    candidates = find_range_boundaries(sizes_df, quantiles)
    shard_boundaries = sorted(candidates[::parts_per_shard])
    boundaries = []
    for shard, (start, end) in enumerate(pairwise(shard_boundaries)):
        inner = candidates[shard * parts_per_shard + 1 : (shard + 1) * parts_per_shard]
        boundaries += [
            start,
            *sorted(min(max(boundary, start), end) for boundary in inner),
        ]
    return boundaries[1:]


def _compute_histogram(sizes_df: DataFrame, bins: set[_Bin]) -> dict[_Bin, list[_Bin]]:
    """Split each bin at its probes, in a single pass that collects at most one row per probe."""
    sorted_bins = sorted(bins, key=lambda parent: parent.start)
    probes = [probe for parent in sorted_bins for probe in parent.probes()]
    max_keys = array_literal([parent.end.key - 1 for parent in sorted_bins], "bigint")
    bin_index = floor(col("probe") / _PROBES_PER_BIN).cast("int")
    histogram_df = (
        sizes_df.withColumn("probe", find_range_index(col("key"), probes, "bigint") - 1)
        .filter(col("key") <= get(max_keys, bin_index))
        .groupBy("probe")
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    sub_bins = {parent: [] for parent in sorted_bins}
    for probe, min_key, max_key, size, row_count in sorted(histogram_df.collect()):
        parent = sorted_bins[probe // _PROBES_PER_BIN]
        previous = sub_bins[parent][-1].end if sub_bins[parent] else parent.start
        start = RangeBoundary(min_key, previous.bytes_below, previous.rows_below)
        end = RangeBoundary(
            max_key + 1, previous.bytes_below + size, previous.rows_below + row_count
        )
        sub_bins[parent].append(_Bin(start, end))
    return sub_bins
