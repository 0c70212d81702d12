"""Cluster institutions into peer groups using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    log,
    stddev_pop,
    when,
)

from grantlake.models.silver import read_releases
from grantlake.operators.rows import scalar_aggregate
from grantlake.session import materialize, run_concurrently

# A standard deviation below this is treated as floating-point rounding error.
_MIN_STDDEV = 1e-9


def build_institution_profiles(releases: DataFrame) -> DataFrame:
    """Compute ``awards``, ``mean_amount`` and ``active_years`` for each institution."""
    return (
        releases.filter(isnotnull("institution") & (col("amount") > 0))
        .groupBy("institution")
        .agg(
            count("*").alias("awards"),
            avg("amount").alias("mean_amount"),
            count_distinct("ano").cast("int").alias("active_years"),
        )
    )


def assign_segments(
    profiles: DataFrame, segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster standardized profiles, numbering the segments in ascending order of award count.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is kept.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    features = {
        "size": log("awards"),
        "wealth": log("mean_amount"),
        "age": col("active_years"),
    }
    standardized = profiles.withColumns(
        {name: _standardize(profiles, column) for name, column in features.items()}
    )
    points = materialize(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            standardized
        )
    )
    fit_tasks = [
        partial(_fit_kmeans, points, segments, seed) for seed in range(num_runs)
    ]
    models = run_concurrently(points.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = get(lit(segment_ids), "prediction").alias("segment")
    return best_model.transform(points).select(*profiles.columns, segment)


def institution_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institutions into five segments by award count, mean amount and active years."""
    return assign_segments(build_institution_profiles(read_releases(spark, data_dir)))


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    return KMeans(k=segments, seed=seed, solver="row", maxIter=50, tol=0.01).fit(points)


def _standardize(df: DataFrame, column: Column) -> Column:
    mean = scalar_aggregate(df, avg(column))
    stddev = scalar_aggregate(df, stddev_pop(column))
    return when(stddev > _MIN_STDDEV, (column - mean) / stddev).otherwise(0.0)
