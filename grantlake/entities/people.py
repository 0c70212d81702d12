"""Unsupervised probabilistic record linkage of awards to people.

A *mention* is a distinct combination of name, scholarship, institution, programme and year. Each
mention has several *match keys*, each combining name tokens with some of those context fields.
Following the Fellegi-Sunter model, a key's weight is the log odds that mentions sharing it refer to
the same person:

* rare tokens and contexts get higher weights than common ones, so a rare name matches on its own,
  while people with the same common name are linked only if they also share, say, a scholarship;
* each omitted token is penalized by the log probability of a misspelling, so a badly misspelt name
  matches only with strong contextual evidence.

All frequencies and rates are estimated from the data. Mentions that share a key whose weight meets
the threshold are linked by grouping on that key, which avoids pairwise comparisons.
"""

import logging
import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    log2,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from grantlake.entities.spellings import MIN_NAME_LENGTH
from grantlake.functions.text import normalize_text, hash_join_key, missing_to_null
from grantlake.models.silver import read_releases
from grantlake.operators.components import with_components
from grantlake.operators.joins import salted_lookup
from grantlake.operators.rows import with_computed
from grantlake.session import materialize, stash

# Field combinations that can support a name match. The first is empty, for name-only matches.
CONTEXT_FIELDS = (
    (),
    ("institution",),
    ("programme", "year"),
    ("institution", "programme", "year"),
    ("scholarship",),
)
_NO_CONTEXT_INDEX = CONTEXT_FIELDS.index(())
_SCHOLARSHIP_CONTEXT_INDEX = CONTEXT_FIELDS.index(("scholarship",))
_ATTRIBUTES = ("scholarship", "institution", "programme", "year")

# A name is unambiguous if its total token weight exceeds log2(mention count) by this many bits.
_UNIQUE_NAME_MARGIN_BITS = 4

# Prior used to smooth the estimated misspelling rate.
_ASSUMED_MISSPELLING_RATE = 0.05

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinkageModel:
    """Fitted record linkage parameters, as base-2 logarithms.

    ``prior`` is the odds that two random mentions are the same person, ``agreement`` the rate at
    which a person's mentions agree on each entry of `CONTEXT_FIELDS`, and ``misspelling`` the rate
    at which they differ in a given name token.
    """

    prior: float
    agreement: list[float]
    misspelling: float


def link_people(releases: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Assign each release a ``person_id`` and that person's most frequent ``person_name``.

    Both are null for a release without a valid name. Mentions are linked when their estimated match
    probability is at least ``min_probability``.
    """
    keyed_releases = stash(
        releases.withColumn("scholarship", missing_to_null(col("id_bolsa")))
        .withColumn("year", year("day"))
        .withColumn("mention", hash_join_key("holder", *_ATTRIBUTES))
    )
    mentions = _extract_mentions(keyed_releases)
    mention_count = mentions.count()
    weighted_mentions = _add_rarity_weights(mentions, mention_count)
    model = _fit_linkage_model(weighted_mentions, mention_count)
    log.info("linking %d mentions with %s", mention_count, model)

    threshold = math.log2(min_probability / (1 - min_probability))
    match_keys = materialize(_build_match_keys(weighted_mentions, model, threshold))
    representatives = match_keys.groupBy("key").agg(F.min("mention").alias("hub"))
    edges = (
        salted_lookup(match_keys, representatives, ["key"])
        .select("mention", "hub")
        .toDF("a", "b")
    )
    people = _assign_person_ids(
        with_components(mentions.select("mention", "name", "count"), "mention", edges)
    )
    linked_releases = salted_lookup(keyed_releases, people, ["mention"])
    return linked_releases.select(
        "id", "id_bolsa", "holder", "person_id", "person_name"
    )


def holder_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link awards to people, disambiguating shared names and matching badly misspelt ones."""
    return link_people(read_releases(spark, data_dir))


def _extract_mentions(keyed_releases: DataFrame) -> DataFrame:
    """Return the distinct mentions with their hashed name tokens (``words``) and ``contexts``."""

    def hash_context(index: int, attributes: tuple[str, ...]) -> Column:
        all_non_null = concat(lit(""), *attributes).isNotNull()
        return when(all_non_null, xxhash64(lit(index), *attributes))

    mention_counts = keyed_releases.groupBy("mention", "holder", *_ATTRIBUTES).count()
    token_hashes = transform(split("name", "[ -]+"), lambda token: xxhash64(token))
    return materialize(
        with_computed(mention_counts, name=normalize_text("holder"))
        .filter(length("name") >= MIN_NAME_LENGTH)
        .select(
            "mention",
            "name",
            "count",
            token_hashes.alias("words"),
            array(*(hash_context(*entry) for entry in enumerate(CONTEXT_FIELDS))).alias(
                "contexts"
            ),
        )
    )


def _add_rarity_weights(mentions: DataFrame, mention_count: int) -> DataFrame:
    """Add an inverse frequency weight, in ``bits``, to each name token and context of a mention.

    Common tokens co-occur far more often than by chance. Unless its tokens alone make a name
    unambiguous, its weight is therefore capped at ``ceiling``, the observed full-name weight.
    """
    hashes = concat("contexts", array(xxhash64(lit(-1), "words")), "words")
    features = mentions.select("mention", posexplode(hashes).alias("slot", "value"))
    tokens = F.slice("slots", len(CONTEXT_FIELDS) + 2, F.size("slots"))
    is_ambiguous = (
        _sum_bits(tokens) <= math.log2(max(mention_count, 1)) + _UNIQUE_NAME_MARGIN_BITS
    )
    weights = features.groupBy("value").agg(
        log2(mention_count / count("*")).alias("bits")
    )
    sorted_features = sort_array(collect_list(struct("slot", "value", "bits")))
    return materialize(
        salted_lookup(features, weights, ["value"])
        .groupBy("mention")
        .agg(sorted_features.alias("slots"))
        .select(
            "mention",
            F.slice("slots", 1, len(CONTEXT_FIELDS)).alias("contexts"),
            tokens.alias("words"),
            when(is_ambiguous, col("slots")[len(CONTEXT_FIELDS)]["bits"]).alias(
                "ceiling"
            ),
        )
    )


def _fit_linkage_model(
    weighted_mentions: DataFrame, mention_count: int
) -> LinkageModel:
    """Estimate the model parameters from groups of mentions that almost certainly match."""
    matches_per_mention, agreement_rates = _estimate_match_rates(weighted_mentions)
    return LinkageModel(
        prior=math.log2(matches_per_mention / max(mention_count, 1)),
        agreement=[
            math.log2(rate) for rate in (1 - max(agreement_rates), *agreement_rates)
        ],
        misspelling=math.log2(_estimate_misspelling_rate(weighted_mentions)),
    )


def _estimate_match_rates(weighted_mentions: DataFrame) -> tuple[float, list[float]]:
    """Estimate the mean matches per mention and context agreement rates from unambiguous names.

    Counts are smoothed so that even an empty table yields usable rates.
    """
    context_stats = (
        weighted_mentions.filter(isnull("ceiling"))
        .select(col("words.value").alias("name"), inline("contexts"))
        .dropna()
        .groupBy("slot", "name", "value")
        .count()
        .groupBy("slot")
        .agg(
            _count_ordered_pairs("count").alias("pairs"),
            F.sum("count").alias("mentions"),
        )
        .take(len(CONTEXT_FIELDS))
    )
    pair_counts = Counter({row.slot: row.pairs for row in context_stats})
    mention_counts = Counter({row.slot: row.mentions for row in context_stats})
    total_pairs = pair_counts[_NO_CONTEXT_INDEX]
    agreement_rates = [
        (pair_counts[index] + 1) / (total_pairs + 2)
        for index in range(1, len(CONTEXT_FIELDS))
    ]
    return (total_pairs + 1) / (mention_counts[_NO_CONTEXT_INDEX] + 1), agreement_rates


def _estimate_misspelling_rate(weighted_mentions: DataFrame) -> float:
    """Estimate how often a token differs when the scholarship and all other name tokens match."""
    scholarship = col("contexts")[_SCHOLARSHIP_CONTEXT_INDEX]["value"]
    blocking_key = xxhash64(
        scholarship, "slot", array_remove("words.value", col("value"))
    )
    total_pairs, identical_pairs = (
        weighted_mentions.filter(scholarship.isNotNull() & (F.size("words") > 2))
        .select("*", inline("words"))
        .groupBy(blocking_key.alias("others"), "value")
        .count()
        .groupBy("others")
        .agg(
            F.sum("count").alias("count"),
            _count_ordered_pairs("count").alias("identical"),
        )
        .agg(zeroifnull(_count_ordered_pairs("count")), zeroifnull(F.sum("identical")))
        .first()
    )
    return (total_pairs - identical_pairs + 1) / (
        total_pairs + 1 / _ASSUMED_MISSPELLING_RATE
    )


def _build_match_keys(
    weighted_mentions: DataFrame, model: LinkageModel, threshold: float
) -> DataFrame:
    """Return each mention's match keys whose weight is at least ``threshold``.

    A key uses all name tokens, all but one, or a single token. A subset that meets the threshold on
    its own is combined with no context other than the scholarship, which lets it match longer names
    that need that extra evidence.
    """
    tokens = col("words")
    leave_one_out = transform(tokens, lambda token: array_remove(tokens, token))
    singletons = transform(tokens, lambda token: array(token))
    key_tokens = col("kept")
    omitted_count = F.size(tokens) - F.size(key_tokens)
    name_weight = (
        least(_sum_bits(key_tokens), "ceiling") + omitted_count * model.misspelling
    )
    context_weight = col("bits") + get(lit(model.agreement), "slot")
    required_weight = threshold - model.prior - col("name_weight")
    is_redundant = (required_weight <= model.agreement[0]) & ~col("slot").isin(
        _NO_CONTEXT_INDEX, _SCHOLARSHIP_CONTEXT_INDEX
    )
    token_subsets = weighted_mentions.withColumn(
        "kept", explode(concat(array(tokens), leave_one_out, singletons))
    )
    return (
        with_computed(
            token_subsets.filter(F.size(key_tokens) > 0),
            part=xxhash64("kept.value"),
            name_weight=name_weight,
        )
        .select("mention", "part", "name_weight", inline("contexts"))
        .filter((context_weight >= required_weight) & ~is_redundant)
        .select("mention", xxhash64("part", "value").alias("key"))
    )


def _assign_person_ids(clustered_mentions: DataFrame) -> DataFrame:
    """Map each mention to a person, using its component's smallest mention key as the id."""
    people = (
        clustered_mentions.groupBy("component", "name")
        .agg(F.sum("count").alias("count"), F.min("mention").alias("mention"))
        .groupBy("component")
        .agg(
            F.min("mention").alias("person_id"),
            F.min(struct(-col("count"), "name"))["name"].alias("person_name"),
        )
    )
    return salted_lookup(clustered_mentions, people, ["component"]).select(
        "mention", "person_id", "person_name"
    )


def _sum_bits(tokens: Column) -> Column:
    return aggregate(tokens["bits"], lit(0.0), lambda acc, bits: acc + bits)


def _count_ordered_pairs(group_size_col: str) -> Column:
    """Count the ordered pairs within groups as the sum of ``n * (n - 1)`` over group sizes."""
    size = col(group_size_col).cast("double")
    return F.sum(size * (size - 1))
