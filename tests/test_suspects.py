"""Tests for spatial outlier detection on synthetic station networks."""

import random
from datetime import date, timedelta

from gaugeline.plans.spatial.suspects import neighbour_check
from tests.support.compare import assert_matches_sql
from tests.support.faults import get_shuffle_write_bytes
from tests.support.made_up import make_utc_timestamp, write_data_folder


def network(
    folder, coordinates: list[tuple[float, float]], n_days: int
) -> tuple[str, int]:
    """Write noisy station time series with gaps and spikes, and return the data directory and reading count."""
    rng, rows = random.Random(6), []
    stations = [
        (f"s{index}", None, *lat_lon, 0.0) for index, lat_lon in enumerate(coordinates)
    ]
    for offset in range(n_days):
        day = date(2020, 6, 15) + timedelta(days=offset)
        for location, *_ in stations:
            if rng.random() < 0.9:
                max_temp = round(rng.gauss(20, 2) + rng.choice([0] * 30 + [-9, 9]), 1)
                rows.append(
                    (
                        len(rows),
                        day.isoformat(),
                        location,
                        0.0,
                        max_temp,
                        0.0,
                        make_utc_timestamp(2024),
                    )
                )
    return write_data_folder(folder, weather_readings=rows, stations=stations), len(
        rows
    )


def test_shuffle_bytes_per_reading_are_bounded_for_dense_network(spark, tmp_path):
    rng = random.Random(1)
    data_dir, n_readings = network(
        tmp_path, [(rng.uniform(40, 41), rng.uniform(10, 11)) for _ in range(300)], 100
    )
    bytes_before = get_shuffle_write_bytes(spark)
    outliers_df = neighbour_check(spark, data_dir)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 100 * n_readings
    assert_matches_sql(outliers_df, neighbour_check, data_dir)


def test_medians_are_exact_across_spatial_block_and_period_boundaries(spark, tmp_path):
    rng = random.Random(2)
    corner_coords = [
        (rng.uniform(-0.9, 0.9), rng.choice([-1, 1]) * rng.uniform(179.1, 180))
        for _ in range(60)
    ]
    polar_coords = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(20)]
    dense_coords = [(rng.gauss(0.1, 0.03), rng.gauss(179.8, 0.03)) for _ in range(80)]
    data_dir, _ = network(
        tmp_path,
        [
            *corner_coords,
            *polar_coords,
            *dense_coords,
            *[(0.0, 180.0)] * 3,
            *[(5.0, 5.0)] * 2,
        ],
        30,
    )
    outliers_df = neighbour_check(spark, data_dir)
    assert outliers_df.count() > 100
    assert_matches_sql(outliers_df, neighbour_check, data_dir)
