"""Rule-based entity resolution for institution and holder names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from grantlake.functions.text import empty_to_null, normalize_text
from grantlake.operators.components import with_components
from grantlake.operators.joins import salted_lookup
from grantlake.operators.rows import with_computed
from grantlake.operators.similarity import find_one_edit_links
from grantlake.session import materialize
from grantlake.sources.tables import read_table

# Shorter names are placeholders or initials, which would produce false matches at edit distance 1.
MIN_NAME_LENGTH = 5


def resolve_institution_aliases(raw_awards: DataFrame) -> DataFrame:
    """Cluster institution acronyms and names into entities, linking those that share a row.

    A renamed institution keeps its acronym and one with a new acronym keeps its name, so connected
    components track an institution across any number of changes.
    """

    def build_alias_key(kind: str) -> Column:
        return concat(
            lit(f"{kind}:"),
            empty_to_null(normalize_text(f"instituicaoexecutora_{kind}")),
        )

    edges = materialize(
        raw_awards.groupBy("instituicaoexecutora_sigla", "instituicaoexecutora_nome")
        .count()
        .select(
            build_alias_key("sigla").alias("a"),
            build_alias_key("nome").alias("b"),
            "count",
        )
    )
    aliases = (
        edges.select(
            explode(array_compact(array("a", "b"))).alias("alias_key"), "count"
        )
        .groupBy("alias_key")
        .agg(F.sum("count").alias("row_count"))
    )
    clustered_aliases = with_components(aliases, "alias_key", edges)
    entities = clustered_aliases.groupBy("component").agg(
        F.min("alias_key").alias("entity"), count("*").alias("entity_size")
    )
    resolved_aliases = salted_lookup(clustered_aliases, entities, ["component"])
    return resolved_aliases.select("alias_key", "entity", "entity_size", "row_count")


def resolve_holder_spellings(raw_awards: DataFrame) -> DataFrame:
    """Cluster names linked by single edits and map each to its cluster's most frequent spelling."""
    spelling_counts = raw_awards.groupBy("bolsista").count()
    names = materialize(
        with_computed(spelling_counts, holder_key=normalize_text("bolsista"))
        .filter(length("holder_key") >= MIN_NAME_LENGTH)
        .groupBy("holder_key")
        .agg(F.sum("count").alias("row_count"))
        # The checkpoint keeps these ids stable, and they are cheaper to shuffle than names.
        .withColumn("name_id", monotonically_increasing_id())
    )
    clustered_names = with_components(
        names, "name_id", find_one_edit_links(names, "name_id", "holder_key")
    )
    clusters = clustered_names.groupBy("component").agg(
        F.min(struct(-col("row_count"), "holder_key"))["holder_key"].alias(
            "canonical_key"
        ),
        count("*").alias("group_size"),
    )
    resolved_names = salted_lookup(clustered_names, clusters, ["component"])
    return resolved_names.select(
        "holder_key", "canonical_key", "group_size", "row_count"
    )


def institution_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each institution's spellings, acronyms and former names to a single entity."""
    return resolve_institution_aliases(read_table(spark, data_dir, "award_records"))


def holder_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holder names that differ only by case, accents, whitespace or typos."""
    return resolve_holder_spellings(read_table(spark, data_dir, "award_records"))
