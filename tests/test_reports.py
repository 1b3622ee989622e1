"""Tests for reports, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from gaugeline.catalogue import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_utc_timestamp, make_readings, write_data_folder

START_DATE = date(2020, 1, 1)


def day(offset: int) -> date:
    return START_DATE + timedelta(offset)


def make_daily_series(
    metrics: list[tuple | None], location: str = "Dock", first: date = START_DATE
) -> list[tuple]:
    """Build rows for consecutive days starting at `first`, skipping days whose entry is None."""
    return [
        (str(first + timedelta(offset)), location, *values)
        for offset, values in enumerate(metrics)
        if values
    ]


@pytest.fixture
def report(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "1"})

    def run_report(name: str, rows: list[tuple], **datasets: list[tuple]):
        datasets.setdefault("weather_readings", make_readings(rows))
        return QUERIES[name](spark, write_data_folder(tmp_path, **datasets))

    return run_report


def test_heatwaves(report):
    # The threshold is the 45th of 50 sorted values. The two hot days after the gap are too few to form a heatwave.
    max_temps = [20.0] * 44 + [25.0, 31.0, 33.0, 32.0, None, 40.0, 41.0]
    result = report(
        "heatwaves",
        make_daily_series(
            [max_temp and (None, max_temp, None) for max_temp in max_temps]
        ),
    )
    assert_same_rows(result, [("Dock", day(45), day(47), 3, 25.0, 33.0)])


def test_dry_spells(report):
    rainfall = [0.9] * 10 + [1.0] + [0.0] * 9 + [None] + [0.0] * 11 + [math.nan]
    result = report(
        "dry_spells", make_daily_series([(None, None, amount) for amount in rainfall])
    )
    assert_same_rows(
        result,
        [("Dock", day(0), day(9), 10, True), ("Dock", day(21), day(31), 11, False)],
    )


def test_rolling_means(report):
    rows = make_daily_series(
        [
            (0.0, 10.0, 3.0),
            (-999.0, 0.0, 0.0),
            *[None] * 27,
            (2.0, 20.0, 0.0),
            (6.0, 30.0, 1.0),
        ]
    )
    expected = [
        (day(0), 1, 0.0, 10.0, 3.0),
        (day(29), 2, 1.0, 15.0, 1.5),
        (day(30), 2, 4.0, 25.0, 0.5),
    ]
    assert_same_rows(report("rolling_means", rows).drop("location"), expected)


def test_monthly_normals(report):
    rows = make_daily_series([(0.0, 10.0, 1.0)] * 20) + make_daily_series(
        [(4.0, 14.0, 4.0)] * 31, first=date(2021, 1, 1)
    )
    rows += make_daily_series([(30.0, 40.0, 0.0)] * 19, first=date(2022, 1, 1))
    expected = [
        (2020, 1, 20, 5.0, 1.0, 7.0, 2.5, 2, -2.0),
        (2021, 1, 31, 9.0, 4.0, 7.0, 2.5, 2, 2.0),
    ]
    assert_same_rows(report("monthly_normals", rows).drop("location"), expected)


def test_gap_interpolation(report):
    rows = make_daily_series(
        [
            (0.0, 10.0, None),
            (-999.0, 20.0, None),
            None,
            (6.0, 30.0, None),
            *[None] * 8,
            (0.0, 0.0, None),
        ]
    )
    expected = [
        ("min_temp", day(1), 2.0, 2),
        ("min_temp", day(2), 4.0, 2),
        ("max_temp", day(2), 25.0, 1),
    ]
    assert_same_rows(report("gap_interpolation", rows).drop("location"), expected)


def test_reading_version_history(report):
    rows = [
        ("d", "Dock", min_temp, math.nan, None) for min_temp in (1.0, 1.0, 2.0, 1.0)
    ]
    result = report("reading_version_history", rows).select(
        "version", "reading_id", "min_temp", "valid_to"
    )
    expected = [
        (1, 0, 1.0, make_utc_timestamp(2024, hours=2)),
        (2, 2, 2.0, make_utc_timestamp(2024, hours=3)),
        (3, 3, 1.0, None),
    ]
    assert_same_rows(result, expected)


def test_yearly_means_restated(report):
    on_time = make_utc_timestamp(2021, 2, 1, microseconds=-1)
    late = make_utc_timestamp(2021, 2, 1)
    readings = [
        (1, "2020-01-01", "Dock", 1.0, 10.0, 0.0, on_time),
        (2, "2020-01-01", "Dock", 3.0, 10.0, 0.0, late),
        (3, "2020-01-02", "Dock", 5.0, 20.0, 3.0, late),
        (4, "2020-01-02", "Mill", 5.0, 20.0, 3.0, on_time),
    ]
    result = report("yearly_means_restated", [], weather_readings=readings)
    assert_same_rows(result, [(2020, "Dock", 1, 2, 1.0, 10.0, 0.0, 4.0, 15.0, 1.5)])


def test_network_yearly_series(report):
    # The only location with both years warms by 1 degree. With a new hot location, the raw mean rises by 11.
    rows = make_daily_series([(None, 10.0, None)] * 300) + make_daily_series(
        [(None, 11.0, None)] * 300, first=date(2021, 1, 1)
    )
    rows += make_daily_series([(None, 31.0, None)] * 300, "Oasis", date(2021, 1, 1))
    expected = [(2020, 1, 10.0, 20.0), (2021, 2, 21.0, 21.0)]
    assert_same_rows(report("network_yearly_series", rows), expected, tolerance=1e-6)


def test_station_register_audit(report):
    stations = [
        ("Dock", "N", 1.0, 2.0, 0.0),
        ("Twin", None, 1.0, 2.0, 0.0),
        ("Lost", "N", -999.0, 2.0, 0.0),
    ]
    rows = [
        ("d", location, 1.0, 2.0, 3.0)
        for location in ("Dock", "Dock", "Lost", "New", None)
    ]
    expected = [
        ("Dock", "shared_position", 2),
        ("Lost", "no_position", 1),
        ("New", "unlisted", 1),
    ]
    expected += [
        ("Twin", problem, 0) for problem in ("silent", "no_district", "shared_position")
    ]
    assert_same_rows(
        report("station_register_audit", rows, stations=stations).drop(
            "last_received_at"
        ),
        expected,
    )


def test_regional_rain_events(report):
    # Stations are 44 km apart on the equator. A three-day event crosses the antimeridian; rain two days later is excluded.
    longitudes = {"A": 179.5, "B": 179.9, "C": -179.7, "D": -179.3}
    stations = [
        (name, None, 0.0, longitude, 0.0) for name, longitude in longitudes.items()
    ]
    rainfall = [
        (0, "A", 10.0),
        (1, "A", 12.0),
        (1, "B", 30.0),
        (2, "C", 11.0),
        (3, "D", 9.9),
        (4, "D", 50.0),
    ]
    rows = [
        (str(day(offset)), name, None, None, amount)
        for offset, name, amount in rainfall
    ]
    assert_same_rows(
        report("regional_rain_events", rows, stations=stations),
        [(0, day(0), day(2), 3, 4, 30.0)],
    )


def test_store_split_points(report):
    rows = [
        (d, "X", 1.0, 2.0, rain)
        for d, rain in [
            ("b", 0.0),
            ("a", math.nan),
            ("b", 1.0),
            ("c", None),
            (None, 0.0),
        ]
    ]
    assert_same_rows(
        report("store_split_points", rows), [(0, "", "b-X", 1), (1, "b-X", None, 1)]
    )
