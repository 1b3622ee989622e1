"""Tests for the shared operators against brute-force implementations, using synthetic data skewed towards one key."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeline.functions.geo import EARTH_RADIUS_KM
from gaugeline.operators.components import connected_components
from gaugeline.operators.fitting import fit_to_convergence
from gaugeline.operators.latest import merge_per_key
from gaugeline.operators.lookup import LookupTable
from gaugeline.operators.neighbours import Neighbourhoods
from gaugeline.operators.regression import fit_linear_predictor, fit_least_squares
from gaugeline.operators.skew import HeavyKeys, salted_join
from gaugeline.operators.sliced_window import SLICE_COLUMN, UNSLICED, SlicedWindow
from gaugeline.workspace import create_small_dataframe
from tests.support.compare import assert_same_rows, to_tuples

SKEWED_ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(2)
    keys = [
        rng.choice(["hot"] * 6 + ["warm"] * 2 + [f"cold {rng.randrange(300)}"] * 2)
        for _ in range(SKEWED_ROW_COUNT)
    ]
    rows = [
        (key, rng.randrange(40), i * 2**33, rng.choice([None, 1, 2]))
        for i, key in enumerate(keys)
    ]
    return create_small_dataframe(
        spark, rows, "key string, major int, minor bigint, value int"
    ).repartition(4)


def get_max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("combine", [{}, {"count": "sum"}])
def test_merge_per_key_keeps_entire_latest_row(skewed, combine):
    latest_rows, counts = {}, {}
    for key, *row in sorted(to_tuples(skewed), key=lambda row: row[1:3]):
        latest_rows[key], counts[key] = row, counts.get(key, 0) + 1
    result_df = merge_per_key(
        skewed.withColumn("count", F.lit(1)), ["key"], combine, ["major", "minor"]
    )
    expected = [
        (key, *row, counts[key] if combine else 1) for key, row in latest_rows.items()
    ]
    assert_same_rows(
        result_df.select("key", "major", "minor", "value", "count"), expected
    )


def test_sliced_window_matches_standard_window(skewed):
    window = SlicedWindow(["key"], ["major", "minor"])
    # The filter empties some slices entirely.
    row_filter = ~F.col("major").between(10, 20)
    sliced_df = window.row_number(window.slice(skewed).filter(row_filter), "place")
    sliced_df = window.lead(
        window.lag(sliced_df, ["value"], "before"), ["value"], "after"
    ).drop(SLICE_COLUMN)

    standard_window = Window.partitionBy("key").orderBy("major", "minor")
    value = F.struct("value")
    expected_df = skewed.filter(row_filter).withColumns(
        {
            "place": F.row_number().over(standard_window),
            "before": F.lag(value).over(standard_window),
            "after": F.lead(value).over(standard_window),
        }
    )
    assert_same_rows(sliced_df.select(*expected_df.columns), expected_df)


def test_sliced_window_splits_only_hot_keys(skewed):
    slice_counts = to_tuples(
        SlicedWindow(["key"], ["major", "minor"])
        .slice(skewed)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert max(count for _, _, count in slice_counts) < SKEWED_ROW_COUNT / 10
    assert {
        slice_id for key, slice_id, _ in slice_counts if key.startswith("cold")
    } == {UNSLICED}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_matches_standard_join(spark, no_broadcasts, skewed, how):
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("cold 7", 2), ("absent", 3), (None, 4)],
        "key string, found int",
    )
    df = skewed.withColumn("key", F.nullif("key", F.lit("cold 8")))
    result_df = LookupTable(lookup_df, ["key"]).join(df, how=how)
    assert_same_rows(result_df, df.join(lookup_df, "key", how))


def test_large_lookup_spreads_hot_key_across_partitions_even_with_duplicate_rows(
    settings, no_broadcasts, skewed
):
    settings({"spark.sql.adaptive.enabled": "false"})
    lookup_df = skewed.select("key").distinct()
    assert get_max_partition_size(skewed.join(lookup_df, "key")) > SKEWED_ROW_COUNT / 2
    assert (
        get_max_partition_size(LookupTable(lookup_df, ["key"]).join(skewed))
        < SKEWED_ROW_COUNT / 3
    )
    assert (
        get_max_partition_size(
            LookupTable(lookup_df, ["key"]).join(skewed.select("key"))
        )
        < SKEWED_ROW_COUNT / 3
    )


def test_large_lookup_joins_int_keys_to_bigint_keys(spark, no_broadcasts):
    df = spark.range(100).selectExpr("int(id % 50) AS id")
    assert_same_rows(LookupTable(spark.range(50), ["id"]).join(df), df)


def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("gaugeline.operators.lookup.BROADCAST_BYTES", 1000)
    assert LookupTable(spark.range(10), ["id"]).fits_broadcast
    assert not LookupTable(
        spark.range(10).withColumn("note", F.lit("x" * 200)), ["id"]
    ).fits_broadcast


def test_least_squares_per_key(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(200, 3)) + [1000, 0, 0]
    target = features @ [0.5, -2, 3] + rng.normal(size=200)
    rows = [
        ("a", *row, value)
        for row, value in zip(features.tolist(), target.tolist(), strict=True)
    ]
    rows += [("flat", 1.0, 2.0, 3.0, 4.0)] * 5
    fits_df = fit_least_squares(
        create_small_dataframe(
            spark, rows, "key string, x double, y double, z double, t double"
        ),
        ["key"],
        "t",
        ["x", "y", "z"],
    )

    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(200), features]), target
    )
    expected = [
        ("a", *coefficients.tolist(), math.sqrt(residual_sum_squares / 200)),
        ("flat", None, None, None, None, None),
    ]
    assert_same_rows(
        fits_df.select("key", "intercept", "x", "y", "z", "rmse"),
        expected,
        tolerance=1e-8,
    )


def test_linear_predictor_handles_collinear_or_constant_features_and_empty_input(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS x", "double(id) AS copy", "1D AS flat", "3D + 2 * id AS target"
    )
    prediction = fit_linear_predictor(df, "target", ["x", "copy", "flat"])
    assert_same_rows(df.select(prediction), df.select("target"), tolerance=1e-7)
    assert df.select(fit_linear_predictor(df.limit(0), "target", ["x"])).first()[0] == 0


def test_neighbourhoods_are_exact_without_all_pairs_join_in_dense_cluster(spark):
    rng = random.Random(4)
    dense_points = [
        (rng.uniform(-0.003, 0.003), rng.choice([-1, 1]) * rng.uniform(179.997, 180))
        for _ in range(300)
    ]
    boundary_points = [(0.4497, 180.0), (0.0, 179.5503)]
    sparse_points = [(rng.uniform(-1, 1), rng.uniform(179, 180)) for _ in range(60)]
    positions = dict(enumerate([*dense_points, *boundary_points, *sparse_points]))
    rows = [(location, *position) for location, position in positions.items()]
    stations_df = create_small_dataframe(
        spark, rows, "location int, latitude double, longitude double"
    )

    neighbourhoods = Neighbourhoods(stations_df, 50.0)
    station_cells_df = neighbourhoods.place(stations_df.select("location"))
    cell_pairs_df = neighbourhoods.spread(station_cells_df.select("cell").distinct())
    other_stations_df = station_cells_df.selectExpr(
        "cell AS other_cell", "location AS other", "point AS other_point"
    )
    candidates_df = neighbourhoods.spread(station_cells_df).join(
        other_stations_df, "other_cell"
    )
    neighbour_pairs_df = candidates_df.filter(
        F.col("whole") | neighbourhoods.in_reach("point", "other_point")
    ).select("location", "other")

    expected = [
        (a, b)
        for a in positions
        for b in positions
        if haversine_km(positions[a], positions[b]) <= 50
    ]
    assert sorted(to_tuples(neighbour_pairs_df)) == expected
    assert cell_pairs_df.count() < len(expected) / 20


def test_skew_joins_match_standard_join(spark, no_broadcasts):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, id % 500) AS key")
    counts_df = df.groupBy("key").count().filter("key < 400")
    heavy_keys = HeavyKeys.of(counts_df, "key", "count")
    assert len(heavy_keys.hashes) == 1
    assert_same_rows(
        heavy_keys.join(df, counts_df, ["key"], "left"),
        df.join(counts_df, "key", "left"),
    )
    duplicated_df = counts_df.union(counts_df)
    assert_same_rows(
        salted_join(df, duplicated_df, ["key"], spread=["id"]),
        df.join(duplicated_df, "key"),
    )


def test_connected_components_of_long_chain_star_and_small_graphs(
    spark, settings, no_broadcasts
):
    settings({"spark.sql.shuffle.partitions": "2"})
    expected_components = [
        set(range(150)),
        set(range(1000, 2000)),
        {-1, -2},
        {2**63 - 1, -(2**63), 500},
    ]
    edges = [(node, node + 1) for node in range(149)] + [
        (1500, node) for node in range(1000, 2000)
    ]
    edges += [
        (-1, -2),
        (-2, -1),
        (2**63 - 1, 500),
        (-(2**63), 500),
        (600, 600),
        (None, 3),
        (700, None),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    actual_components = (
        components_df.groupBy("component").agg(F.collect_list("node")).collect()
    )
    assert sorted(sorted(nodes) for _, nodes in actual_components) == sorted(
        map(sorted, expected_components)
    )
    assert all(component in nodes for component, nodes in actual_components)


def test_fit_to_convergence_refits_when_iteration_limit_is_reached(spark):
    points_df = spark.range(0, 300, numPartitions=1).select(
        array_to_vector(F.array(F.sqrt("id"))).alias("features")
    )
    estimator = KMeans(k=3, seed=1)
    model = fit_to_convergence(estimator, points_df, first_limit=2)
    assert 2 < model.summary.numIter < model.getMaxIter()


def haversine_km(point1, point2) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )
