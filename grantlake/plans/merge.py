"""Apply a portal's change log to the warehouse incrementally, without a full extraction.

The latest change per id is persisted, including withdrawals. Batches are therefore idempotent and
can arrive in any order, and a later full build reapplies them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from grantlake.models import gold
from grantlake.models.changes import (
    build_version_history,
    merge_changes,
    get_rejected_changes,
    cast_valid_changes,
    get_latest_changes,
)
from grantlake.operators.joins import salted_semi_join, salted_anti_join
from grantlake.plans import build
from grantlake.plans.build import (
    APPLIED_CHANGES,
    CALENDAR,
    FACT,
    HOLDERS,
    INSTITUTIONS,
    SILVER,
)
from grantlake.session import stash
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.tables import read_table

CHANGE_QUARANTINE = "silver.rejected_changes"
HISTORY = "silver.award_history"


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge one batch of changes into silver, and into the gold star schema if it exists.

    Only rows for the batch's ids and their old and new scholarships are recomputed; the rest are
    copied. Nothing is published until every table is written, and silver is published after gold,
    so a batch that fails at any point can safely be retried.
    """
    batch = stash(get_latest_changes(cast_valid_changes(changes)))
    rejected = get_rejected_changes(changes)
    ids = batch.select("id")
    applied = batch
    latest_changes = batch
    if warehouse.exists(APPLIED_CHANGES):
        previous_changes = warehouse.read(APPLIED_CHANGES)
        latest_changes = stash(
            get_latest_changes(batch.union(salted_semi_join(previous_changes, ids)))
        )
        applied = salted_anti_join(previous_changes, ids).union(latest_changes)
    if warehouse.exists(CHANGE_QUARANTINE):
        quarantined = warehouse.read(CHANGE_QUARANTINE)
        rejected = quarantined.union(
            rejected.join(quarantined, "change_id", "left_anti")
        )

    silver = warehouse.read(SILVER)
    upserts = latest_changes.filter(~col("withdrawn")).select(silver.columns)
    tables = {CHANGE_QUARANTINE: rejected}
    if all(map(warehouse.exists, build.GOLD_MODELS)):
        tables |= _build_updated_gold(
            build.stored_star(warehouse), silver, batch, upserts
        )
    tables |= {SILVER: merge_changes(silver, latest_changes), APPLIED_CHANGES: applied}
    warehouse.publish_all(tables)


def awards_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the change log into silver, building silver first if it doesn't exist."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(SILVER):
        build.silver_awards(spark, data_dir, warehouse)
    apply_changes(warehouse, read_table(spark, data_dir, "award_changes"))
    return warehouse.read(SILVER)


def incremental_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Apply the change log to gold in batches, and return all rows of its four tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(SILVER):
        build.silver_awards(spark, data_dir, warehouse)
    if not all(map(warehouse.exists, build.GOLD_MODELS)):
        build.build(warehouse, ["gold"])
    changes = read_table(spark, data_dir, "award_changes")
    for batch_no in range(batches):
        apply_changes(
            warehouse, changes.filter(pmod("change_id", lit(batches)) == batch_no)
        )
    return build.stored_star(warehouse).stacked()


def award_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish every version of the changed awards with its validity period (SCD Type 2)."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = cast_valid_changes(read_table(spark, data_dir, "award_changes"))
    return warehouse.publish(HISTORY, build_version_history(changes))


def _build_updated_gold(
    star: gold.Star, silver: DataFrame, batch: DataFrame, upserts: DataFrame
) -> dict[str, DataFrame]:
    """Return the gold tables after replacing the silver rows of the batch's ids with ``upserts``."""
    ids = batch.select("id")
    versions = (
        salted_semi_join(silver, ids).union(upserts).union(batch.select(silver.columns))
    )
    scholarship_ids = stash(versions.select("id_bolsa").dropna().distinct())
    unchanged_rows = salted_anti_join(silver, ids)
    affected_rows = salted_anti_join(
        stash(salted_semi_join(silver, scholarship_ids)), ids
    ).union(upserts)
    return {
        HOLDERS: salted_anti_join(star.holders, scholarship_ids).union(
            gold.holders(affected_rows)
        ),
        FACT: gold.clustered_fact(
            salted_anti_join(star.fact, ids).union(gold.fact(upserts))
        ),
        INSTITUTIONS: salted_anti_join(star.institutions, ids).union(
            gold.institutions(upserts)
        ),
        CALENDAR: gold.calendar(unchanged_rows.union(upserts)),
    }
