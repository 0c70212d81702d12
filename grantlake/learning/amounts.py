"""Impute missing planned amounts from programme, year and institution.

The log amount is modelled as a sum of effects, each fitted as the median of the residuals from the
previous effects (Tukey's median polish). Medians are robust to the 100x outliers caused by
misplaced decimal points, and they minimize the reported metric, mean absolute log error.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    rint,
    zeroifnull,
)

from grantlake.functions.text import hash_join_key
from grantlake.learning.holdout import (
    HOLDOUT,
    TRAIN,
    is_in_split,
    report_evaluation,
    split,
)
from grantlake.models.silver import read_releases
from grantlake.operators.joins import salted_lookup, salted_lookup_all
from grantlake.operators.rows import scalar_aggregate
from grantlake.session import materialize, stash
from grantlake.sinks.warehouse import Warehouse

EVALUATION_TABLE = "gold.amount_model_error"

# Each effect's features and shrinkage: the group size at which the effect is shrunk by half.
EFFECTS = {
    "programme": (("programme",), 0),
    "year": (("ano",), 5),
    "programme_year": (("programme", "ano"), 3),
    "institution": (("institution",), 10),
}

# Log amounts are binned in 0.2% steps, so a group's histogram stays small at any row count.
_STEPS_PER_UNIT = 500


def predict_amounts(releases: DataFrame) -> DataFrame:
    """Predict amounts for holdout and missing rows, with the programme median as a baseline."""
    join_keys = {
        f"{name}_key": hash_join_key(*features)
        for name, (features, _) in EFFECTS.items()
    }
    split_df = split(releases, "amount", usable=col("amount") > 0).withColumns(
        join_keys
    )
    log_amount_bin = rint(log("amount") * _STEPS_PER_UNIT).alias("residual")
    histogram = materialize(
        split_df.filter(is_in_split(TRAIN)).groupBy(*join_keys, log_amount_bin).count()
    )
    global_median = scalar_aggregate(
        _fit_median_effects(histogram.withColumn("all", lit(0)), "all", 0),
        F.max("effect"),
    )

    effect_lookups = []
    for name, (_, shrinkage) in EFFECTS.items():
        key = f"{name}_key"
        effects = stash(_fit_median_effects(histogram, key, shrinkage))
        effect_lookups.append((effects.toDF(key, f"{name}_effect"), [key]))
        if len(effect_lookups) < len(EFFECTS):
            histogram = _subtract_effects(histogram, effects, key)

    baseline = coalesce("programme_effect", global_median)
    adjustments = (
        zeroifnull(f"{name}_effect") for name in EFFECTS if name != "programme"
    )
    return salted_lookup_all(
        split_df.filter(~is_in_split(TRAIN)), effect_lookups
    ).select(
        "row_kind",
        "id",
        "programme",
        "ano",
        "amount",
        exp(sum(adjustments, baseline) / _STEPS_PER_UNIT).alias("predicted_amount"),
        exp(baseline / _STEPS_PER_UNIT).alias("baseline_amount"),
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean ``|ln(predicted / amount)|`` on holdout rows for the model and baseline."""
    errors = (
        avg(F.abs(log(f"{prefix}_amount") - log("amount"))).alias(f"{name}_error")
        for prefix, name in (("predicted", "model"), ("baseline", "baseline"))
    )
    return predictions.filter(is_in_split(HOLDOUT)).agg(
        count("*").alias("holdout_rows"), *errors
    )


def amount_imputation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute missing amounts and publish the holdout error of the model and baseline."""
    predictions = materialize(predict_amounts(read_releases(spark, data_dir)))
    report_evaluation(
        warehouse or Warehouse.scratch(spark),
        EVALUATION_TABLE,
        compute_holdout_error(predictions),
    )
    return predictions.drop("baseline_amount")


def _fit_median_effects(histogram: DataFrame, key: str, shrinkage: int) -> DataFrame:
    """Compute each group's ``effect`` as its median residual, shrunk toward 0 for small groups."""
    group_window = Window.partitionBy(key)
    group_size = F.max("rows")
    return (
        histogram.groupBy(key, "residual")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "so_far": F.sum("count").over(group_window.orderBy("residual")),
                "rows": F.sum("count").over(group_window),
            }
        )
        .filter(2 * col("so_far") >= col("rows"))
        .groupBy(key)
        .agg(
            rint(F.min("residual") * group_size / (group_size + shrinkage)).alias(
                "effect"
            )
        )
    )


def _subtract_effects(histogram: DataFrame, effects: DataFrame, key: str) -> DataFrame:
    new_residual = col("residual") - col("effect")
    return materialize(
        salted_lookup(histogram, effects, [key])
        .withColumn("residual", new_residual)
        .drop("effect")
    )
