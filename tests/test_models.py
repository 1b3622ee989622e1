"""Tests for results with no SQL equivalent: approximations against exact values, and models against held-out data."""

import bisect
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.plans.climate.distributions import (
    QUANTILES,
    approx_coverage_counts,
    approx_yearly_quantiles,
)
from gaugeline.plans.models.clusters import climate_clusters, cluster_locations
from gaugeline.plans.models.forecast import forecast_maxima, max_temp_forecast
from gaugeline.plans.models.impute import (
    impute_min_temperatures,
    impute_missing_min_temp,
)
from gaugeline.plans.models.rain import predict_rain, rain_tomorrow_model
from gaugeline.plans.models.seasons import seasonal_trend_fit
from gaugeline.schemas import MEAN_COLUMNS
from gaugeline.sources.datasets import read_archive
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_same_rows, to_tuples, select

NEXT_DAYS_SQL = """
    SELECT today.location, today.day, today.max_temp, later.max_temp AS later_max, later.rainfall AS later_rain
    FROM {days} AS today
    LEFT JOIN daily_series AS later ON later.location = today.location AND later.day = today.day + {ahead}
"""


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    values_sql = """SELECT year(day), location, metric, value
                FROM dated_readings UNPIVOT (value FOR metric IN (min_temp, max_temp, rainfall))
                WHERE isfinite(value) ORDER BY value"""
    for *key, value in select(data, values_sql):
        groups[tuple(key)].append(value)

    estimates = approx_yearly_quantiles(spark, data).collect()
    assert sorted(tuple(row[:3]) for row in estimates) == sorted(groups)
    for row in estimates:
        sorted_values = groups[tuple(row[:3])]
        assert row.readings == len(sorted_values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect.bisect_right(sorted_values, row[name])
            rank_tolerance = 0.002 * len(sorted_values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sorted_values)
                <= max_rank + rank_tolerance
            )


def test_approx_coverage_is_close_to_exact_distinct_counts(spark, data):
    exact_counts_sql = """SELECT period, count(*), count(DISTINCT location), count(DISTINCT (location, day))
               FROM (SELECT *, unnest([d[:7], d[:4], 'all']) AS period FROM dated_readings) GROUP BY period"""
    estimates = sorted(to_tuples(approx_coverage_counts(spark, data)))
    expected = sorted(select(data, exact_counts_sql))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    for estimate, exact in zip(estimates, expected, strict=True):
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.04, abs=1)


def test_seasonal_fit_matches_numpy(spark, data):
    series = defaultdict(list)
    max_temp_sql = "SELECT location, day, max_temp FROM daily_series WHERE is_temperature(max_temp)"
    for location, day, value in select(data, max_temp_sql):
        series[location].append(((day - date(2020, 1, 1)).days / 365.25, value))

    expected = []
    for location, points in series.items():
        if len(points) >= 730:
            years, values = np.array(points).T
            design_matrix = np.column_stack(
                [years**0, years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
            )
            coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
                design_matrix, values
            )
            expected.append(
                (
                    location,
                    len(points),
                    *coefficients.tolist(),
                    math.sqrt(residual_sum_squares / len(points)),
                )
            )
    assert expected
    assert_same_rows(seasonal_trend_fit(spark, data), expected, tolerance=1e-7)


def test_clusters_converge_with_lower_inertia_than_temperature_bins(spark, sample_data):
    rows = sorted(
        to_tuples(climate_clusters(spark, sample_data)),
        key=lambda row: (row[2], row[0]),
    )
    means_sql = """SELECT location, avg(min_temp), avg(max_temp), avg(rainfall) FROM weather_readings
               WHERE is_temperature(min_temp) AND is_temperature(max_temp) AND is_rainfall(rainfall)
                 AND location IS NOT NULL
               GROUP BY location HAVING count(*) >= 300"""
    assert_same_rows([row[:4] for row in rows], select(sample_data, means_sql))

    points, cluster_labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    bin_labels = np.arange(len(rows)) * 5 // len(rows)
    row_indices = np.arange(len(rows))
    assert (
        compute_squared_distances(cluster_labels).argmin(axis=1) == cluster_labels
    ).all()
    inertia = compute_squared_distances(cluster_labels)[
        row_indices, cluster_labels
    ].sum()
    assert (
        inertia
        <= 0.6 * compute_squared_distances(bin_labels)[row_indices, bin_labels].sum()
    )


@pytest.mark.parametrize(("distinct", "used"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_cluster_count_is_limited_by_distinct_points(spark, distinct, used):
    rows = [(str(i), 0.1, 20.0, float(min(i, distinct - 1))) for i in range(200)]
    clustered_df = cluster_locations(
        create_small_dataframe(spark, rows, f"location string, {MEAN_COLUMNS}")
    )
    labels = {cluster for (cluster,) in to_tuples(clustered_df.select("cluster"))}
    assert len(labels) == used
    assert labels <= set(range(5))


def test_rain_model_outperforms_base_rate(spark, data):
    scored_df = rain_tomorrow_model(spark, data)
    outcomes_sql = f"""SELECT location, day, if(is_rainfall(later_rain), later_rain >= 1, NULL)
               FROM ({NEXT_DAYS_SQL.format(days="plausible_days", ahead=1)})"""
    outcomes = select(data, outcomes_sql)
    assert_same_rows(
        scored_df.drop("probability"), [row for row in outcomes if row[1].year >= 2024]
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in to_tuples(scored_df.select("probability"))
    )

    labelled = np.array(
        to_tuples(
            scored_df.filter("rained IS NOT NULL").select("probability", "rained")
        ),
        dtype=float,
    )
    base_rate = np.mean(
        [
            rained
            for _, day, rained in outcomes
            if rained is not None and day < date(2023, 12, 31)
        ]
    )
    if len(labelled) >= 2000:
        assert np.mean((labelled[:, 0] - labelled[:, 1]) ** 2) <= 0.95 * np.mean(
            (base_rate - labelled[:, 1]) ** 2
        )


def test_forecast_outperforms_persistence_baseline(spark, data):
    scored_df = max_temp_forecast(spark, data)
    expected_sql = f"""SELECT location, day, max_temp, if(is_temperature(later_max), later_max, NULL)
               FROM ({NEXT_DAYS_SQL.format(days="daily_series", ahead=7)})
               WHERE is_temperature(max_temp) AND year(day) >= 2024"""
    assert_same_rows(scored_df.drop("forecast"), select(data, expected_sql))
    assert all(
        math.isfinite(forecast)
        for (forecast,) in to_tuples(scored_df.select("forecast"))
    )

    count, model_mae, baseline_mae = scored_df.selectExpr(
        "count(actual)", "avg(abs(forecast - actual))", "avg(abs(max_temp - actual))"
    ).first()
    assert count < 2000 or model_mae <= 0.93 * baseline_mae


def test_min_temp_imputation_outperforms_mean_range_baseline(spark, data):
    scored_df = impute_missing_min_temp(spark, data)
    daily_sql = """SELECT location, day, max_temp, if(is_temperature(min_temp), min_temp, NULL)
              FROM daily_series WHERE is_temperature(max_temp)"""
    daily_rows = select(data, daily_sql)
    assert_same_rows(
        scored_df.drop("estimate"),
        [row for row in daily_rows if row[3] is None or row[1].year >= 2024],
    )
    assert all(
        -math.inf < estimate <= max_temp
        for estimate, max_temp in to_tuples(scored_df.select("estimate", "max_temp"))
    )

    mean_range = np.mean(
        [
            max_temp - min_temp
            for _, day, max_temp, min_temp in daily_rows
            if min_temp is not None and day.year < 2024
        ]
    )
    count, model_mae, baseline_mae = scored_df.selectExpr(
        "count(actual)",
        "avg(abs(estimate - actual))",
        f"avg(abs(max_temp - {mean_range} - actual))",
    ).first()
    assert count < 2000 or model_mae <= 0.8 * baseline_mae


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(predict_rain, "probability"), (forecast_maxima, "forecast")],
)
def test_predictions_do_not_leak_future_data(spark, sample_data, model, prediction):
    readings_df = read_archive(spark, sample_data)
    with_future_df, without_future_df = (
        model(input_df)
        .filter("day <= '2024-02-01'")
        .select("location", "day", prediction)
        for input_df in (readings_df, readings_df.filter("d <= '2024-02-01'"))
    )
    assert_same_rows(with_future_df, without_future_df, tolerance=1e-6)


def test_imputation_does_not_leak_test_period_min_temps(spark, sample_data):
    readings_df = read_archive(spark, sample_data)
    masked_df = readings_df.withColumn(
        "min_temp", F.when(F.col("d") < "2024", F.col("min_temp"))
    )
    assert_same_rows(
        impute_min_temperatures(readings_df).drop("actual"),
        impute_min_temperatures(masked_df).drop("actual"),
        tolerance=1e-6,
    )
