"""Impute missing programmes from amount, year and institution.

The model is a decision list. Each combination of feature values seen in training becomes a rule
that predicts its most frequent programme, and each award uses the most reliable matching rule.
Fitting is a single aggregation whose cost does not grow with the number of programmes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    floor,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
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
from grantlake.operators.joins import salted_lookup
from grantlake.session import materialize, stash
from grantlake.sinks.warehouse import Warehouse

EVALUATION = "gold.programme_model_accuracy"

# Feature sets that rules can match on. The empty set is the baseline and matches every award.
RULE_FEATURES = (
    (),
    ("institution",),
    ("institution", "ano"),
    ("amount_band",),
    ("amount_band", "ano"),
    ("amount_band", "institution"),
    ("amount_step", "ano"),
    ("amount_step", "ano", "institution"),
)
_FEATURES = ("amount_band", "amount_step", "ano", "institution")


def predict_programmes(releases: DataFrame) -> DataFrame:
    """Predict programmes for holdout and missing rows, along with a majority-class baseline."""
    # Bin amounts into ~10% bands and ~1% steps. Unlike log, asinh handles zero and negative values.
    scaled_amount = asinh("amount")
    features_df = (
        split(releases, "programme", usable=lit(True))
        .withColumns(
            {
                "amount_band": floor(scaled_amount * 10),
                "amount_step": floor(scaled_amount * 100),
            }
        )
        .withColumn("case", hash_join_key(*_FEATURES))
    )
    scoring_df = features_df.filter(~is_in_split(TRAIN))
    distinct_features = materialize(scoring_df.select("case", *_FEATURES).distinct())
    predictions = stash(
        salted_lookup(
            _with_rule_keys(distinct_features),
            _fit_rules(features_df.filter(is_in_split(TRAIN))),
            ["rule"],
        )
        .groupBy("case")
        .agg(
            F.max(struct("reliability", "verdict"))["verdict"].alias(
                "predicted_programme"
            ),
            min_by("verdict", "rule_no").alias("baseline_programme"),
        )
    )
    return salted_lookup(scoring_df, predictions, ["case"]).select(
        "row_kind",
        "id",
        "ano",
        "amount",
        "programme",
        "predicted_programme",
        "baseline_programme",
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on holdout rows for the model and baseline."""
    accuracies = (
        avg((col(f"{prefix}_programme") == col("programme")).cast("int")).alias(name)
        for prefix, name in (
            ("predicted", "model_accuracy"),
            ("baseline", "baseline_accuracy"),
        )
    )
    return predictions.filter(is_in_split(HOLDOUT)).agg(
        count("*").alias("holdout_rows"), *accuracies
    )


def programme_imputation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute missing programmes and publish the holdout accuracy of the model and baseline."""
    warehouse = warehouse or Warehouse.scratch(spark)
    predictions = materialize(predict_programmes(read_releases(spark, data_dir)))
    report_evaluation(warehouse, EVALUATION, compute_holdout_accuracy(predictions))
    return predictions.drop("baseline_programme")


def _with_rule_keys(df: DataFrame) -> DataFrame:
    rule_keys = (
        hash_join_key(lit(index), *features)
        for index, features in enumerate(RULE_FEATURES)
    )
    return df.select("*", posexplode(array(*rule_keys)).alias("rule_no", "rule"))


def _fit_rules(train_df: DataFrame) -> DataFrame:
    return (
        _with_rule_keys(train_df.groupBy(*_FEATURES, "programme").count())
        .groupBy("rule", "programme")
        .agg(F.sum("count").alias("count"))
        .groupBy("rule")
        .agg(
            F.max(struct("count", "programme"))["programme"].alias("verdict"),
            _wilson_lower_bound(F.max("count"), F.sum("count")).alias("reliability"),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.0) -> Column:
    """Compute the Wilson lower bound of a success rate, which penalizes rules with low support."""
    margin = z * sqrt(successes * ((trials - successes) / trials) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)
