"""Tests for repairs, location name normalisation and sigma clipping, using deliberately invalid synthetic readings."""

import json
import math
import random
import statistics
import struct
from datetime import date, timedelta

import pytest

from gaugeline.plans.means.cleaned import clean_and_average
from gaugeline.plans.means.clipped import compute_sigma_clipped_means
from gaugeline.plans.means.eras import merge_yearly_sources
from gaugeline.plans.readings.repairs import list_repairs, repair_readings
from gaugeline.plans.readings.validation import apply_validation_rules
from gaugeline.schemas import (
    INDEX_DOCUMENT_SCHEMA,
    MEANS,
    METRICS,
    READING_SCHEMA,
    STORE_CELL_SCHEMA,
)
from gaugeline.sources.datasets import read_archive, read_dataset
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.made_up import make_utc_timestamp, make_readings

REPAIR_CASES = {
    (10.0, 20.0, 0.0): (10.0, 20.0, 0.0, None),
    (None, 60.0, 2000.0): (None, 60.0, 2000.0, None),
    (50.0, 68.0, 1.0): (10.0, 20.0, 1.0, "fahrenheit"),
    (20.0, 10.0, None): (10.0, 20.0, None, "swapped"),
    (68.0, 50.0, -0.1): (10.0, 20.0, 0.0, "fahrenheit,gauge_drift,swapped"),
    (-999.0, 68.0, 1.0): (None, 20.0, 1.0, "fahrenheit,blanked"),
    (9999.9, 20.0, -0.6): (None, 20.0, None, "blanked"),
    (math.nan, None, math.inf): (None, None, None, "blanked"),
}


@pytest.fixture
def archive_of(spark):
    return lambda rows: create_small_dataframe(
        spark, make_readings(rows), READING_SCHEMA
    )


def test_repairs_are_applied_in_order_and_labelled(archive_of):
    readings_df = archive_of(
        [("2020-01-01", "Dock", *raw_metrics) for raw_metrics in REPAIR_CASES]
    )
    repaired_df = repair_readings(readings_df).select("reading_id", *METRICS, "repairs")
    assert_same_rows(
        repaired_df,
        [(reading_id, *row) for reading_id, row in enumerate(REPAIR_CASES.values())],
    )


def test_repaired_metrics_pass_validation_and_repair_is_idempotent(spark, awkward_data):
    repaired_df = repair_readings(read_archive(spark, awkward_data)).drop("repairs")
    validated_df = apply_validation_rules(
        repaired_df, read_dataset(spark, awkward_data, "stations")
    )
    violated_rules = {
        rule
        for (rules,) in to_tuples(validated_df.select("broken_rules"))
        for rule in rules
    }
    assert violated_rules and not violated_rules & {"out_of_range", "min_above_max"}
    assert repair_readings(repaired_df).filter("repairs IS NOT NULL").isEmpty()


def test_correction_replaces_earlier_reading_across_location_name_variants(archive_of):
    rows = [
        ("2020-01-01", "Dock", 0.0, 0.0, 0.0),
        ("2020-01-02", "Dock", 50.0, 68.0, 2.0),
        ("2020-01-03", "Dock", -999.0, 1.0, 1.0),
        ("2020-01-01", " DOCK", 20.0, 30.0, 4.0),
    ]
    assert_same_rows(
        clean_and_average(archive_of(rows)),
        [(2020, "Dock", 2, False, 1, 1, 15.0, 25.0, 3.0)],
    )


def test_low_fahrenheit_readings_are_converted_and_future_dates_are_dropped(archive_of):
    rows = [(f"2020-01-{day:02}", "Dock", 4.0, 14.0, 0.0) for day in range(1, 9)]
    rows += [
        ("2020-01-09", "Dock", 41.0, 59.0, 0.0),
        ("2020-01-10", "Dock", 13.0, 33.0, 0.0),
    ]
    rows += [
        ("2091-01-01", "Dock", 4.0, 14.0, 0.0),
        ("2020-07-01", "Dock", 41.0, 59.0, None),
    ]
    repaired_df = list_repairs(archive_of(rows)).select(
        "d", "min_temp", "max_temp", "repairs"
    )
    assert_same_rows(repaired_df, [("2020-01-09", 5.0, 15.0, "fahrenheit")])
    assert_same_rows(
        clean_and_average(archive_of(rows)),
        [(2020, "Dock", 10, False, 1, 0, 5.0, 16.0, 0.0)],
    )


def test_yearly_merge_selects_source_with_best_coverage_and_normalises_location(
    spark, archive_of
):
    def make_daily_rows(year: int, count: int, temp: float) -> list[tuple]:
        return [
            (str(date(year, 1, 1) + timedelta(offset)), "Dock", temp, temp, 0.0)
            for offset in range(count)
        ]

    means = dict(zip(MEANS, (20.0, 20.0, 1.0), strict=True))
    documents = [
        (
            str(year),
            make_utc_timestamp(2016),
            json.dumps({"year": str(year), "location": "DOCK ", **means}),
        )
        for year in (2010, 2011, 2012, 2030)
    ]
    cell_values = [b" dock", *(struct.pack(">d", value) for value in (7.0, 7.0, 0.0))]
    cells = [
        (put_id, day, "info", qualifier, value, make_utc_timestamp(2017))
        for put_id, (day, *_) in enumerate(make_daily_rows(2016, 50, 0))
        for qualifier, value in zip(("location", *METRICS), cell_values, strict=True)
    ]
    readings = (
        make_daily_rows(2010, 1, 45.0)
        + make_daily_rows(2011, 100, 45.0)
        + make_daily_rows(2012, 300, 9.0)
        + make_daily_rows(2016, 40, 45.0)
    )
    readings += make_daily_rows(1970, 1, 9.0) + make_daily_rows(2099, 365, 9.0)

    index_df = create_small_dataframe(spark, documents, INDEX_DOCUMENT_SCHEMA)
    store_df = create_small_dataframe(spark, cells, STORE_CELL_SCHEMA)
    merged_df = merge_yearly_sources(index_df, store_df, archive_of(readings))
    expected = [
        (year, "Dock", "index", None, True, 20.0, 20.0, 1.0) for year in (2010, 2011)
    ]
    expected += [
        (2012, "Dock", "archive", 300, True, 9.0, 9.0, 0.0),
        (2016, "Dock", "store", 50, False, 7.0, 7.0, 0.0),
    ]
    assert_same_rows(merged_df, expected)


@pytest.mark.parametrize("max_clips", [0, 2, 5])
def test_sigma_clipping_on_skewed_groups_matches_reference_implementation(
    archive_of, max_clips
):
    rng = random.Random(6)
    groups = {
        "City": [rng.gauss(20, 3) for _ in range(3000)]
        + [10.0**power for power in range(2, 16, 2)],
        "On the limit": [0.1] * 9 + [0.7],
        "Constant": [0.1] * 30,
    }
    expected = []
    for location, values in groups.items():
        inliers, clip_count = values, 0
        for _ in range(max_clips):
            mean, threshold = (
                statistics.mean(inliers),
                3 * statistics.pstdev(inliers) + 1e-9,
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= threshold
            ]
            inliers, clip_count = next_inliers, clip_count + (
                len(next_inliers) < len(inliers)
            )
        expected.append(
            (
                2020,
                location,
                "max_temp",
                len(inliers),
                len(values) - len(inliers),
                clip_count,
                statistics.mean(inliers),
            )
        )

    rows = [
        ("2020-01-01", location, None, value, None)
        for location, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        compute_sigma_clipped_means(archive_of(rows), max_clips=max_clips), expected
    )
