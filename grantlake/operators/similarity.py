"""Exact similarity joins that avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from grantlake.operators.joins import salted_lookup, salted_lookup_all
from grantlake.operators.rows import with_computed
from grantlake.session import materialize, get_shuffle_partitions

_SETS_PER_SLICE = 32


def find_one_edit_links(names: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Link distinct strings at Levenshtein distance 1, measured in code points.

    Each string is indexed by itself and by each of its single-character deletions. Matching strings
    in a bucket are linked to one representative, which gives the same connected components as
    linking every pair. A bucket holds at most one string per position and character, regardless of
    table size. Returns the columns ``a`` and ``b``.
    """
    deletion_pos = col("gap")
    variant = concat(
        left(text_col, deletion_pos - 1), substr(text_col, deletion_pos + 1)
    )
    deletion_index = (
        names.select(
            node_col, text_col, explode(sequence(lit(0), length(text_col))).alias("gap")
        ).withColumn("rest", variant)
        # Use a 128-bit hash of each variant, so shuffle size isn't quadratic in the name length.
        .select(
            node_col,
            "gap",
            xxhash64("rest").alias("high"),
            xxhash64(lit(1), "rest").alias("low"),
        )
    )
    bucket_window = Window.partitionBy("high", "low").orderBy("gap")
    deletion_match = F.min(when(deletion_pos == 0, col(node_col))).over(bucket_window)
    substitution_match = F.min(node_col).over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return deletion_index.select(
        col(node_col).alias("a"),
        coalesce(deletion_match, substitution_match).alias("b"),
    )


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` must be materialized and have a unique ``set_id`` and ``members``, a non-empty array
    without duplicates. Returns ``set_a``, ``set_b`` and the exact ``similarity``, once per pair.

    Uses prefix filtering: with members ordered by ascending frequency, two sets that meet the
    threshold must share a member of their prefixes (Xiao et al., "Efficient similarity joins for
    near duplicate detection"). Frequent members outside the prefixes produce no candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    candidates = materialize(
        _find_candidate_pairs(_build_prefixes(sets, threshold_ratio), threshold_ratio)
    )
    member_lookups = [
        (
            sets.select("set_id", "members").toDF(f"set_{side}", f"members_{side}"),
            [f"set_{side}"],
        )
        for side in "ab"
    ]
    pairs_with_overlap = with_computed(
        salted_lookup_all(candidates, member_lookups),
        shared=size(array_intersect("members_a", "members_b")).cast("bigint"),
    )
    intersection_size = col("shared")
    union_size = size("members_a") - intersection_size + size("members_b")
    return pairs_with_overlap.filter(
        _meets_threshold(intersection_size, threshold_ratio, union_size)
    ).select("set_a", "set_b", (intersection_size / union_size).alias("similarity"))


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: its rarest members, one more than a similar set could be missing.

    ``rest`` is the upper bound on the overlap with another set if this is their rarest shared
    member. Members that occur in exactly the same sets are deduplicated, since they would generate
    the same candidate pairs. Two near-duplicates are therefore paired once, however many members
    they share.
    """
    members = sets.select(
        "set_id",
        size("members").cast("bigint").alias("size"),
        explode("members").alias("member"),
    )
    member_stats = members.groupBy("member").agg(
        F.count("*").alias("count"), bit_xor(xxhash64("set_id")).alias("holders")
    )
    # Each set fits in one input row, which bounds the size of these window partitions.
    group_max_overlap = F.max("rest").over(
        Window.partitionBy("set_id", "count", "holders")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "member")
    return materialize(
        salted_lookup(members, member_stats, ["member"])
        # A member of only one set cannot match, and would sort last in this window anyway.
        .filter(col("count") > 1)
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .filter(_meets_threshold(col("rest"), threshold, col("size")))
        .withColumn("stands_in", col("rest") == group_max_overlap)
        .filter("stands_in")
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join sets on prefix member, keeping pairs whose overlap bound can meet the threshold.

    Frequent members are salted into slices to avoid skew from large groups of near-duplicates.
    """
    min_overlap_ratio = threshold / (1 + threshold)
    can_be_smaller_set = _meets_threshold(
        col("rest"), 2 * min_overlap_ratio, col("size")
    )
    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    required_slices = least(
        ceil(F.count("*") / _SETS_PER_SLICE), lit(num_partitions)
    ).alias("slices")
    slice_counts = (
        prefixes.filter(can_be_smaller_set).groupBy("member").agg(required_slices)
    )
    with_slice_counts = salted_lookup(prefixes, slice_counts, ["member"]).dropna()
    num_slices = col("slices")
    join_sides = {
        "a": with_slice_counts.filter(can_be_smaller_set).withColumn(
            "slice", pmod(xxhash64("set_id"), num_slices)
        ),
        "b": with_slice_counts.withColumn(
            "slice", explode(sequence(lit(0), num_slices - 1))
        ),
    }
    a, b = (
        df.repartition(num_partitions, "member", "slice").alias(name)
        for name, df in join_sides.items()
    )
    return (
        a.join(b, ["member", "slice"])
        .filter(struct("a.size", "a.set_id") < struct("b.size", "b.set_id"))
        .filter(
            _meets_threshold(
                least("a.rest", "b.rest"),
                min_overlap_ratio,
                col("a.size") + col("b.size"),
            )
        )
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check ``count / total >= threshold`` in integers, so a pair exactly on it is kept."""
    return count * threshold.denominator >= total * threshold.numerator
