"""Change data capture (CDC) for the updates, inserts and deletes a portal sends after landing.

Each change carries the record's full new content, and is valid if it is well-formed and has an id.
Changes can arrive late, duplicated or out of order, so precedence is based on the portal's event
time, never on arrival time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from grantlake.models.silver import cast_valid_awards, with_failed_columns
from grantlake.operators.joins import salted_anti_join
from grantlake.operators.ordered import lead_value, lag_value, scan_in_order, sum_before
from grantlake.operators.rows import latest_per_key

CHANGE_ORDER = ("changed_at", "change_id")

# A change creates a new version only if at least one of these columns differs.
VERSIONED_COLUMNS = (
    "ano",
    "id_bolsa",
    "bolsista",
    "valortotalprevisto",
    "data_disponibilizacao",
)


def cast_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Return valid changes in the silver schema, plus change metadata and a ``withdrawn`` flag."""
    withdrawn = col("withdrawn").eqNullSafe(True).alias("withdrawn")
    return cast_valid_awards(
        changes_df.filter(isnotnull("_id")), *CHANGE_ORDER, "received_at", withdrawn
    )


def get_rejected_changes(changes_df: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated, with their ``failed_columns``."""
    failed_columns = col("failed_columns")
    failed_with_id = when(
        isnull("_id"), array_prepend(failed_columns, "_id")
    ).otherwise(failed_columns)
    validated_df = with_failed_columns(changes_df).withColumn(
        "failed_columns", failed_with_id
    )
    return validated_df.filter(size(failed_columns) > 0).distinct()


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per id from `cast_valid_changes` output."""
    return latest_per_key(changes_df, ["id"], *CHANGE_ORDER)


def merge_changes(silver_df: DataFrame, latest_changes_df: DataFrame) -> DataFrame:
    """Merge `get_latest_changes` output into silver.

    An upsert replaces all rows for its id with a single row; a withdrawal deletes them.
    """
    upserts_df = latest_changes_df.filter(~col("withdrawn")).select(silver_df.columns)
    return salted_anti_join(silver_df, latest_changes_df.select("id")).union(upserts_df)


def build_version_history(changes_df: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions with validity periods from `cast_valid_changes` output."""
    content = when(~col("withdrawn"), struct(*VERSIONED_COLUMNS))
    states_df = latest_per_key(changes_df, ["id", "changed_at"], "change_id").select(
        "id", "changed_at", content.alias("content")
    )
    transitions_df = (
        scan_in_order(
            states_df, ["id"], ["changed_at"], before=lag_value(struct("content"))
        )
        .filter(~col("content").eqNullSafe(col("before.content")))
        .drop("before")
    )
    starts_version = isnotnull("content")
    periods_df = scan_in_order(
        transitions_df,
        ["id"],
        ["changed_at"],
        earlier_versions=sum_before(starts_version.cast("int")),
        valid_to=lead_value(col("changed_at")),
    )
    return periods_df.filter(starts_version).select(
        "id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "content.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
