"""Streaming jobs for the silver table, holder dimension, monthly totals and changed facts.

Awards can arrive years late, so these jobs use no watermark and never drop late data. Their state
grows with the number of keys, which is why `stream_table` uses the RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from grantlake.functions.casts import to_year
from grantlake.functions.dates import year_month
from grantlake.functions.text import fingerprint, normalize_label
from grantlake.models import gold
from grantlake.models.changes import CHANGE_ORDER, cast_valid_changes
from grantlake.models.silver import get_rejected_awards, cast_valid_awards
from grantlake.sinks.upserts import read_upserted
from grantlake.sinks.versions import VersionedFolder
from grantlake.sources.tables import AWARD_COLUMNS
from grantlake.streaming.runner import append_to, for_each_batch, upsert_into


def ingest_silver(
    awards: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid awards to ``<target>/silver`` and rejected ones to ``<target>/quarantine``."""
    return [
        append_to(cast_valid_awards(awards), f"{target}/silver", interval),
        append_to(get_rejected_awards(awards), f"{target}/quarantine", interval),
    ]


def count_ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    """Count the rows written by `ingest_silver`, by destination and budget year."""
    silver_df = spark.read.parquet(f"{target}/silver").select(
        lit("silver").alias("destination"), "ano", "valortotalprevisto"
    )
    quarantine_df = spark.read.parquet(f"{target}/quarantine").select(
        lit("quarantine").alias("destination"), to_year(col("ano")).alias("ano")
    )
    return (
        silver_df.unionByName(quarantine_df, allowMissingColumns=True)
        .groupBy("destination", "ano")
        .agg(
            count("*").alias("row_count"),
            F.sum("valortotalprevisto").alias("total_amount"),
        )
    )


def maintain_holders(
    awards: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the holder dimension, using the same model as a full build."""
    return [
        upsert_into(
            gold.holders(cast_valid_awards(awards)), target, ["id_bolsa"], interval
        )
    ]


def maintain_changed_facts(
    changes: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the latest change for each award, regardless of arrival order.

    Withdrawals are kept as tombstones, so a late-arriving older change cannot restore an award.
    """
    value_columns = [name for name in gold.FACT_COLUMNS if name != "id"]
    latest_df = (
        cast_valid_changes(changes)
        .groupBy("id")
        .agg(F.max(struct(*CHANGE_ORDER, "withdrawn", *value_columns)).alias("change"))
        .select("id", "change.*")
    )
    return [upsert_into(latest_df, target, ["id"], interval)]


def changed_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact rows written by `maintain_changed_facts`, excluding withdrawn awards."""
    active_df = read_upserted(spark, target).filter(~col("withdrawn"))
    return active_df.select(*gold.FACT_COLUMNS, "change_id", "changed_at")


def maintain_monthly_totals(
    awards: DataFrame, target: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update totals per month and programme, deduplicating redelivered records.

    ``dropDuplicates`` would shuffle all copies of a record to one task, whereas an aggregation
    combines them map-side. A record is new if its first and last batch timestamps are equal.
    """
    hashed_df = awards.withColumn("record", unhex(fingerprint(array(*AWARD_COLUMNS))))
    deduplicated_df = (
        cast_valid_awards(hashed_df, "record", current_timestamp().alias("batch_time"))
        .filter(isnotnull("data_disponibilizacao"))
        .groupBy("record", "data_disponibilizacao", "programa", "valortotalprevisto")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    new_records_df = deduplicated_df.filter("is_new").select(
        year_month(col("data_disponibilizacao")).alias("ano_mes"),
        normalize_label("programa").alias("programme"),
        lit(1).alias("awards"),
        col("valortotalprevisto").alias("total_amount"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _add_to_totals(batch_df, batch_id, target)

    return [for_each_batch(new_records_df, target, process_batch, interval)]


def monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read the totals written by `maintain_monthly_totals`."""
    return VersionedFolder(spark, target).current().read_parquet(spark)


def _add_to_totals(df: DataFrame, batch_id: int, target: str) -> None:
    """Commit new totals on top of the latest earlier batch's, so batch replays are idempotent."""
    table = VersionedFolder(df.sparkSession, target)
    prior_versions = (
        version for version in table.newest_first() if version.tags["batch"] < batch_id
    )
    if base_version := next(prior_versions, None):
        df = df.unionByName(base_version.read_parquet(df.sparkSession))
    totals_df = df.groupBy("ano_mes", "programme").agg(
        F.sum("awards").alias("awards"), F.sum("total_amount").alias("total_amount")
    )
    draft = table.draft(totals_df.schema, batch=batch_id)
    totals_df.write.parquet(draft.location)
    table.commit(draft)
