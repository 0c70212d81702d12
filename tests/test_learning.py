"""Evaluate models on holdout rows and compare fitted results with NumPy."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when

from grantlake.learning import amounts, forecast, programmes, segments
from grantlake.models.silver import read_releases
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    read_release_rows,
    collect_tuples,
)


def held_out(row):
    return (row["id"] or "").endswith("7")


def overwrite_holdout_column(releases_df, column, value):
    should_overwrite = col("id").endswith("7") & isnotnull(column)
    return releases_df.withColumn(
        column, when(should_overwrite, value).otherwise(col(column))
    )


def test_amount_model_beats_programme_median_baseline_without_holdout_leakage(
    spark, sample_dir, warehouse
):
    train_amounts = defaultdict(list)
    for row in read_release_rows(sample_dir):
        if (row["amount"] or 0) > 0 and not held_out(row):
            train_amounts[row["programme"]].append(row["amount"])
    medians = {
        programme: statistics.median(values)
        for programme, values in train_amounts.items()
    }
    global_median = statistics.median(sum(train_amounts.values(), []))

    result_df = amounts.amount_imputation(spark, sample_dir, warehouse)

    rows = result_df.filter("row_kind = 'holdout'").collect()
    error = statistics.mean(
        abs(math.log(row.predicted_amount / row.amount)) for row in rows
    )
    baseline = statistics.mean(
        abs(math.log(medians.get(row.programme, global_median) / row.amount))
        for row in rows
    )
    assert len(rows) >= 500 and error < baseline
    metrics = warehouse.read(amounts.EVALUATION_TABLE).first()
    assert tuple(metrics) == pytest.approx((len(rows), error, baseline), rel=0.02)

    perturbed_df = overwrite_holdout_column(
        read_releases(spark, sample_dir), "amount", col("amount") * 9
    )
    columns = ["id", "predicted_amount"]
    assert_rows_equal(
        amounts.predict_amounts(perturbed_df).select(columns),
        collect_tuples(result_df.select(columns)),
    )


def test_programme_model_beats_majority_class_baseline_without_holdout_leakage(
    spark, sample_dir, warehouse
):
    train_labels = [
        row["programme"] for row in read_release_rows(sample_dir) if not held_out(row)
    ]
    majority_class = statistics.mode(filter(None, train_labels))

    result_df = programmes.programme_imputation(spark, sample_dir, warehouse)

    rows = result_df.filter("row_kind = 'holdout'").collect()
    accuracy = statistics.mean(row.predicted_programme == row.programme for row in rows)
    baseline = statistics.mean(row.programme == majority_class for row in rows)
    assert len(rows) >= 500 and 1 - accuracy <= 0.7 * (1 - baseline)
    assert_rows_equal(
        warehouse.read(programmes.EVALUATION), [(len(rows), accuracy, baseline)]
    )

    perturbed_df = overwrite_holdout_column(
        read_releases(spark, sample_dir), "programme", "OTHER"
    )
    columns = ["id", "predicted_programme"]
    rerun_df = programmes.predict_programmes(perturbed_df)
    assert_rows_equal(
        rerun_df.select(columns), collect_tuples(result_df.select(columns))
    )


def test_models_recover_known_prices_despite_decimal_point_outliers(spark):
    prices = {
        ("A", 2020): 100.0,
        ("A", 2021): 150.0,
        ("B", 2020): 900.0,
        ("B", None): 700.0,
    }
    rows = [
        (None, programme, year, None, price * (100 if i == 0 else 1))
        for (programme, year), price in prices.items()
        for i in range(200)
    ]
    rows += [
        ("no amount", programme, year, "UNSEEN", None) for programme, year in prices
    ]
    rows += [
        (programme, None, year, None, price)
        for (programme, year), price in prices.items()
    ]
    schema = "id string, programme string, ano int, institution string, amount double"
    releases_df = make_df(spark, schema, rows)

    amount_predictions = amounts.predict_amounts(releases_df).collect()
    programme_predictions_df = programmes.predict_programmes(releases_df).select(
        "id", "predicted_programme"
    )

    predicted_prices = {
        (row.programme, row.ano): row.predicted_amount for row in amount_predictions
    }
    assert predicted_prices == pytest.approx(prices, rel=0.01)
    assert_rows_equal(
        programme_predictions_df, [(programme, programme) for programme, _ in prices]
    )


def test_missing_and_holdout_amounts_get_positive_finite_predictions(spark, data_dir):
    expected = [
        (
            "missing" if row["amount"] is None else "holdout",
            row["id"],
            row["amount"],
            True,
        )
        for row in read_release_rows(data_dir)
        if row["amount"] is None or (row["amount"] > 0 and held_out(row))
    ]
    is_valid = (col("predicted_amount") > 0) & (col("predicted_amount") < math.inf)
    result_df = amounts.amount_imputation(spark, data_dir)
    assert_rows_equal(result_df.select("row_kind", "id", "amount", is_valid), expected)


def test_missing_and_holdout_programmes_get_labels_seen_in_training(spark, data_dir):
    rows = read_release_rows(data_dir)
    train_labels = {
        row["programme"] for row in rows if row["programme"] and not held_out(row)
    }
    expected = [
        (
            "holdout" if row["programme"] else "missing",
            row["id"],
            row["programme"],
            True,
        )
        for row in rows
        if not row["programme"] or held_out(row)
    ]
    is_valid = col("predicted_programme").isin(train_labels)
    result_df = programmes.programme_imputation(spark, data_dir)
    assert_rows_equal(
        result_df.select("row_kind", "id", "programme", is_valid), expected
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    rows = segments.institution_segments(spark, sample_dir).collect()
    features = np.array(
        [(math.log(r.awards), math.log(r.mean_amount), r.active_years) for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3, 4}

    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_every_institution_is_profiled(spark, data_dir):
    groups = defaultdict(list)
    for row in read_release_rows(data_dir):
        if row["institution"] and (row["amount"] or 0) > 0:
            groups[row["institution"]].append(row)
    expected = [
        (
            name,
            len(g),
            statistics.mean(r["amount"] for r in g),
            len({r["ano"] for r in g} - {None}),
        )
        for name, g in groups.items()
    ]
    assert_rows_equal(
        segments.institution_segments(spark, data_dir).drop("segment"), expected
    )


def test_identical_institutions_share_one_segment(spark):
    schema = "institution string, awards bigint, mean_amount double, active_years int"
    profiles_df = make_df(spark, schema, [(name, 3, 0.1, 1) for name in "ABC"])
    assert_rows_equal(
        segments.assign_segments(profiles_df).select("segment"), [(0,)] * 3
    )


@pytest.mark.parametrize("count", [1, 2, 5])
def test_up_to_k_institutions_get_distinct_segments(spark, count):
    schema = "awards bigint, mean_amount double, active_years int"
    profiles_df = make_df(spark, schema, [(10**i, 5.0, 1) for i in range(count)])
    assert_rows_equal(
        segments.assign_segments(profiles_df).select("awards", "segment"),
        [(10**i, i) for i in range(count)],
    )


def test_forecast_matches_numpy_least_squares(spark, data_dir):
    series = defaultdict(Counter)
    for row in read_release_rows(data_dir):
        if row["programme"] and row["day"] and row["amount"] is not None:
            series[row["programme"]][
                row["day"].year * 12 + row["day"].month - 1
            ] += row["amount"]
    observed = [month for totals in series.values() for month in totals]

    def build_design_matrix(months):
        return np.array(
            [[month - min(observed), *np.eye(12)[month % 12]] for month in months]
        )

    expected = []
    for programme, totals in series.items():
        history, horizon = range(min(observed), max(observed) + 1), range(
            max(observed) + 1, max(observed) + 13
        )
        coefficients = np.linalg.lstsq(
            build_design_matrix(history), [totals[month] for month in history]
        )[0]
        for month, amount in zip(horizon, build_design_matrix(horizon) @ coefficients):
            expected.append(
                (
                    programme,
                    f"{month // 12}-{month % 12 + 1:02d}",
                    amount,
                    coefficients[0],
                )
            )
    assert_rows_equal(forecast.spend_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("last_day", "months"), [(date(2021, 11, 30), 0), (date(2021, 12, 1), 12)]
)
def test_forecast_requires_two_years_of_history(spark, last_day, months):
    rows = [("P", date(2020, 1, 31), 1.0), ("P", last_day, 2.0)]
    releases_df = make_df(spark, "programme string, day date, amount double", rows)
    assert forecast.next_twelve_months(releases_df).count() == months
