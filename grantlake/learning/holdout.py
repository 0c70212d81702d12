"""Train/holdout/missing split shared by both imputation models."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from grantlake.session import stash
from grantlake.sinks.warehouse import Warehouse

TRAIN = "train"
HOLDOUT = "holdout"
MISSING = "missing"

# Records whose id ends in this digit are excluded from training, for an unbiased error estimate.
HOLDOUT_DIGIT = "7"

log = logging.getLogger(__name__)


def split(releases: DataFrame, target_col: str, usable: Column) -> DataFrame:
    """Label releases with ``row_kind`` and persist them, dropping unusable non-null targets.

    Splitting by record id prevents duplicates from leaking between the training and holdout sets.
    """
    row_kind = (
        when(isnull(target_col), MISSING)
        .when(usable & col("id").endswith(HOLDOUT_DIGIT), HOLDOUT)
        .when(usable, TRAIN)
    )
    columns = ("id", "programme", "ano", "institution", "amount")
    return stash(
        releases.select(row_kind.alias("row_kind"), *columns).dropna(subset="row_kind")
    )


def is_in_split(split_name: str) -> Column:
    """Check whether a row returned by `split` belongs to the named split."""
    return col("row_kind") == split_name


def report_evaluation(
    warehouse: Warehouse, table_name: str, metrics: DataFrame
) -> None:
    """Publish and log a model's single row of evaluation metrics."""
    log.info(
        "%s: %s", table_name, warehouse.publish(table_name, metrics).first().asDict()
    )
