"""Pipeline that turns raw documents into a tokenised training mix.

Every stage takes a session, the full output of the previous stage, and the data directory. All
stages but the last preserve the document schema. See each underlying operator for how it handles
nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from grantlake.llm.exact_dedup import drop_exact_duplicates
from grantlake.llm.jaccard_join import drop_near_duplicates
from grantlake.llm.mixing import mix_sources, assign_cyclic_weights
from grantlake.llm.quality_rules import drop_low_quality
from grantlake.llm.queries import (
    SOURCE_WEIGHTS,
    read_documents,
    compute_round_trip_digests,
)
from grantlake.session import stash


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources whose documents mostly fail."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to twice with the same id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into ``ids``, with digests of the token ids and of the decoded text."""
    return compute_round_trip_digests(docs, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), bulky=True)
    return docs
