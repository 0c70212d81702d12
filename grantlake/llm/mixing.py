"""Mix sources to target weights using systematic sampling.

Each source has a target word count, and all its documents have the same expected number of copies:
the target divided by the source size. The expected copies are accumulated per source from a single
random offset, and a document is emitted once for each integer its interval of the sum crosses.

Documents are sorted by size so that long and short ones are sampled evenly. A source's word count
then differs from its target by less than its longest document. Only DataFrame functions are used,
and the cumulative sum is range-partitioned, so no source has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from grantlake.llm.documents import (
    WORD_PATTERN,
    document_key,
    deterministic_uniform,
    text_or_empty,
    with_document_key,
)
from grantlake.operators.ordered import scan_in_order, sum_before
from grantlake.session import get_shuffle_partitions, stash

# Expected copies use fixed point with this many fractional bits, so sums are exact in any order.
_FRACTION_BITS = 24
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """The word budget as a multiple of the corpus size, and the repeat limit for each source."""

    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the ``pattern`` weights round-robin to sources, ordered by code point with null last."""
    sources = (
        docs.select(_source_column()).distinct().withColumn("unnamed", isnull("source"))
    )
    numbered = scan_in_order(
        sources, [], ["unnamed", "source"], number=sum_before(lit(1))
    )
    weight_index = (col("number") % len(pattern)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, pattern)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated by weight, with each
    source capped at ``max_repeats`` times its size. Any excess is redistributed to the other
    sources, up to their caps. A source with no positive weight or no words is allocated nothing.

    A null source is treated like any other, and null text has size 0. Duplicate rows are each
    counted and get the same number of copies. A seeded hash breaks ties in size deterministically.
    """
    plan = _plan_copy_counts(docs, weights, config).withColumn(
        "row", _explode_range("rows")
    )
    return plan.select(
        "identity.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row, with all its columns, the number of times computed by `plan_mix`."""
    copy_counts = (
        _plan_copy_counts(docs, weights, config)
        .filter(col("copies") > 0)
        .select("identity", "copies")
    )
    sampled = with_document_key(docs, "source").join(stash(copy_counts), "identity")
    return sampled.select("document", _explode_range("copies")).select("document.*")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count."""
    source_weights = weights.select(_source_column(), col("weight").cast("double"))
    sources = stash(
        sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("source_size").alias("source_size"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    max_words = col("source_size") * float(config.max_repeats)
    allocation = col("weight") * _solve_words_per_weight(sources, config)
    return sources.select(
        "source", "source_size", least(max_words, allocation).alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Reallocate the budget among uncapped sources until no more hit their cap (water-filling)."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > col("source_size") * float(
            config.max_repeats
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            config.budget * total_words - config.max_repeats * capped_words
        ) / float(uncapped_weight)
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _plan_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute ``copies`` for each distinct document; ``rows`` counts its identical input rows."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = docs.select(document_key("source"), _source_column(), size)
    distinct_docs = stash(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    distinct_docs = distinct_docs.withColumn("words", col("size") * col("rows"))
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )

    scale = 2**_FRACTION_BITS
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    with_rates = _salted_join_targets(
        distinct_docs, compute_source_targets(source_sizes, weights, config)
    ).withColumns(
        {
            "expected": F.round(sampling_rate * scale).cast("bigint"),
            "lot": deterministic_uniform(config.seed, "identity"),
        }
    )
    cumulative = scan_in_order(
        with_rates,
        ["source"],
        ["words", "lot", "identity"],
        before=sum_before(col("expected")),
    )
    start = col("before") + floor(deterministic_uniform(config.seed, "source") * scale)
    end = start + col("expected")
    copies = shiftright(end, _FRACTION_BITS) - shiftright(start, _FRACTION_BITS)
    return cumulative.withColumn("copies", copies)


def _salted_join_targets(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Join targets on source and salt to avoid skew. Sources with more documents use more salts."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    salted = docs.withColumn("salt", pmod(xxhash64("identity"), lit(max_salts)))
    # Struct join keys are null-safe: structs compare equal even when their fields are null.
    source_key = struct("source").alias("key")
    salted_key = struct("source", "salt").alias("cell")
    distinct_keys = salted.select(source_key, salted_key).distinct()
    salted_targets = distinct_keys.join(
        targets.select(source_key, "source_size", "target"), "key"
    )
    return (
        salted.select("*", salted_key)
        .join(salted_targets, "cell")
        .drop("key", "cell", "salt")
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(1), count_col))
