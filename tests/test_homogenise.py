"""Tests for homogenisation on a synthetic town with injected station relocations and on the sample network."""

import math
import os
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gaugeline.plans.spatial.homogenise import (
    find_steps,
    homogenise_series,
    instrument_moves,
)
from gaugeline.schemas import TEMPERATURES
from gaugeline.sources.datasets import read_dataset
from tests.support.faults import get_shuffle_write_bytes
from tests.support.made_up import make_utc_timestamp, write_data_folder

TOWN_STATIONS = [
    (f"s{i}", None, -20 + i / 20, 179.9 - 359.8 * (i % 2), 0.0) for i in range(7)
]
STATIONS = [*TOWN_STATIONS, ("remote", None, 40.0, 0.0, 0.0)]

# Each entry is (location, first day at the new level, min_temp shift, max_temp shift).
STATION_RELOCATIONS = [
    ("s0", date(2020, 3, 1), 0.0, 3.0),
    ("s1", date(2019, 6, 1), 0.0, -1.5),
    ("s1", date(2022, 1, 1), 0.0, 1.0),
    ("s2", date(2021, 8, 17), 4.0, 4.0),
]


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def write_town_data(relocations: list[tuple], output_dir) -> str:
    """Write six years of synthetic readings with the given relocations and two degrees of warming from 2021."""
    rng, rows = random.Random(5), []
    for day_offset in range(6 * 365):
        day = date(2018, 1, 1) + timedelta(days=day_offset)
        base_temp = (
            20
            + 8 * math.sin(day_offset / 58.1)
            + rng.gauss(0, 3)
            + 2 * (day.year >= 2021)
        )
        for location in [*(name for name, *_ in STATIONS), "unlisted"]:
            shifts = [
                (min_shift, max_shift)
                for station, start, min_shift, max_shift in relocations
                if station == location and day >= start
            ]
            min_temp, max_temp = (
                base_temp + rng.gauss(0, 1) + sum(offsets)
                for offsets in zip((-8, 0), *shifts, strict=True)
            )
            rows.append(
                (
                    len(rows),
                    day.isoformat(),
                    location,
                    min_temp,
                    max_temp,
                    0.0,
                    make_utc_timestamp(2024),
                )
            )
    return write_data_folder(output_dir, weather_readings=rows, stations=STATIONS)


def find_remaining_steps(spark, adjusted_df, data_dir: str) -> list:
    daily_df = adjusted_df.select(
        "location",
        "day",
        *(F.col(f"adjusted_{name}").alias(name) for name in TEMPERATURES),
    )
    return find_steps(daily_df, read_dataset(spark, data_dir, "stations")).collect()


def test_each_relocation_is_detected_once_within_shift_dependent_date_tolerance(
    spark, tmp_path
):
    detected = sorted(
        instrument_moves(
            spark, write_town_data(STATION_RELOCATIONS, tmp_path)
        ).collect()
    )
    assert len(detected) == len(STATION_RELOCATIONS)
    for (location, day, *shifts), (
        expected_location,
        expected_day,
        *expected_shifts,
    ) in zip(detected, STATION_RELOCATIONS, strict=True):
        assert location == expected_location and shifts == pytest.approx(
            expected_shifts, abs=0.25
        )
        assert [shift == 0 for shift in shifts] == [
            shift == 0 for shift in expected_shifts
        ]
        assert abs(day - expected_day).days <= 20 / sum(
            shift**2 for shift in expected_shifts
        )


def test_history_is_adjusted_to_current_level_and_untested_stations_are_flagged(
    spark, no_broadcasts, tmp_path
):
    data_dir = write_town_data(
        [*STATION_RELOCATIONS, ("remote", date(2020, 1, 1), 3.0, 3.0)], tmp_path
    )
    adjusted_df = homogenise_series(spark, data_dir)
    last_adjusted_day_exprs = [
        F.max(F.when(F.col(f"adjusted_{name}") != F.col(name), F.col("day")))
        for name in TEMPERATURES
    ]
    station_summaries = {
        name: summary
        for name, *summary in adjusted_df.groupBy("location")
        .agg(F.min("tested"), *last_adjusted_day_exprs)
        .collect()
    }

    assert station_summaries.pop("s2") == [True, date(2021, 8, 16), date(2021, 8, 16)]
    assert all(station_summaries.pop(name)[:2] == [True, None] for name in ("s0", "s1"))
    assert station_summaries == {
        name: [name.startswith("s"), None, None] for name in station_summaries
    }
    assert find_remaining_steps(spark, adjusted_df, data_dir) == []


def test_climate_shift_is_not_detected_as_relocation(spark, tmp_path):
    assert instrument_moves(spark, write_town_data([], tmp_path)).isEmpty()


def test_no_step_changes_remain_in_homogenised_sample_network(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    adjusted_df = homogenise_series(spark, data_dir)
    assert not adjusted_df.filter("adjusted_max_temp != max_temp").isEmpty()
    assert find_remaining_steps(spark, adjusted_df, data_dir) == []


def test_step_date_estimation_does_not_reshuffle_daily_readings(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    relocation_day = date(2019, 1, 10)
    stations = [
        (f"s{i}", None, 40.0 + i // 5, 10 + 1.3 * (i % 5), 0.0) for i in range(25)
    ]
    for day in (
        date(2018, 1, 1) + timedelta(days=day_offset) for day_offset in range(730)
    ):
        for location, *_ in stations:
            min_temp, max_temp = (
                rng.gauss(mean, 0.3) + 5 * (location == "s12" and day >= relocation_day)
                for mean in (10, 20)
            )
            rows.append(
                (
                    len(rows),
                    day.isoformat(),
                    location,
                    min_temp,
                    max_temp,
                    0.0,
                    make_utc_timestamp(2024),
                )
            )
    data_dir = write_data_folder(tmp_path, weather_readings=rows, stations=stations)

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    adjusted_df = homogenise_series(spark, data_dir).filter(
        "adjusted_max_temp != max_temp"
    )
    assert adjusted_df.groupBy("location").agg(F.max("day")).collect() == [
        ("s12", relocation_day - timedelta(days=1))
    ]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 100 * len(rows)


def test_relocation_detection_does_not_shuffle_readings_from_unknown_stations(
    spark, tmp_path
):
    rows = [
        (i, "2020-01-01", f"unlisted {i}", 1.0, 2.0, 0.0, make_utc_timestamp(2024))
        for i in range(20_000)
    ]
    data_dir = write_data_folder(tmp_path, weather_readings=rows, stations=STATIONS)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert instrument_moves(spark, data_dir).isEmpty()
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < len(rows)
