"""Tests for nearest-neighbour search and zone assignment on dense clusters and long chains."""

import json
import random
from datetime import date, datetime

import pytest

from latelane.functions.sphere import chord_length
from latelane.operators.components import find_connected_components
from latelane.operators.proximity import nearby_sites
from latelane.queries import places, weather
from latelane.schemas import ORDERED_AT
from tests import brute_force
from tests.support import assert_same_rows, make_input_df, write_inputs


def random_points_near(seed, count, lat, lon, degrees):
    rng = random.Random(seed)
    return [
        (
            lat + rng.uniform(-degrees, degrees),
            (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def to_hub_rows(points):
    return [
        {"city": f"Hub {i}", "lat": lat, "lon": lon}
        for i, (lat, lon) in enumerate(points)
    ]


def test_nearest_hub_matches_brute_force_in_dense_cluster(spark, tmp_path):
    hubs = random_points_near(1, 600, 40, 180, 0.1) + random_points_near(
        2, 30, 40, 180, 3
    )
    hubs += hubs[:1] * 100
    cities = (
        random_points_near(3, 150, 40, 180, 0.2)
        + random_points_near(4, 100, 40, 180, 4)
        + hubs[:20]
    )
    responses = [
        {
            "response_id": i,
            "order_city": f"City {i}",
            "fetched_at": 0,
            "status": 200,
            "body": json.dumps({"results": [{"latitude": lat, "longitude": lon}]}),
        }
        for i, (lat, lon) in enumerate(cities)
    ]
    data_dir = write_inputs(
        tmp_path, hubs=to_hub_rows(hubs), geocode_responses=responses
    )
    assert_same_rows(
        places.nearest_hub(spark, data_dir), brute_force.nearest_hub(data_dir)
    )


def test_nearby_sites_avoids_all_pairs_comparison_in_dense_cluster(spark):
    points = make_input_df(
        spark, "hubs", to_hub_rows(random_points_near(5, 2000, 10, 10, 0.2))
    ).select("lat", "lon")
    pairs = nearby_sites(
        points, points.toDF("site_lat", "site_lon"), 100, 2 * chord_length(100)
    )
    assert 2000 <= pairs.count() < 2000 * 100


def test_weather_imputation_is_exact_and_searches_daily_only_for_long_gaps(
    spark, tmp_path, monkeypatch
):
    daily_search_counts = []

    def count_daily_searches(points_df, *args, **kwargs):
        if kwargs.get("layer"):
            daily_search_counts.append(points_df.count())
        return nearby_sites(points_df, *args, **kwargs)

    monkeypatch.setattr("latelane.operators.hubs.nearby_sites", count_daily_searches)
    source_cities = random_points_near(1, 150, 40, 180, 0.2) + random_points_near(
        2, 20, 40, 180, 4
    )
    source_cities += source_cities[:1] * 10
    cities = (
        source_cities
        + random_points_near(3, 60, 40, 180, 0.3)
        + random_points_near(4, 40, 40, 180, 5)
        + source_cities[:5]
        + [(None, None)]
    )
    bodies = [
        json.dumps({"results": [{"latitude": lat, "longitude": lon}]})
        for lat, lon in cities
    ]
    responses = [
        {
            "response_id": i,
            "order_city": f"City {i}",
            "fetched_at": 0,
            "status": 200,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    rng = random.Random(5)
    coverage = dict(enumerate([1, 0.95, 0.95, 0.9, 0.9, 0.8, 0.7, 0.5, 0.1], 1))
    history = [
        {
            "order_city": f"City {i}",
            "date": date(2024, 1, day),
            "weather_code": rng.randrange(100),
        }
        for day, fraction in coverage.items()
        for i in [*range(len(source_cities)), len(cities) - 1]
        if rng.random() < fraction
    ]
    lines = [
        {"order_city": row["order_city"], ORDERED_AT: datetime(2024, 1, day)}
        for row in responses
        for day in coverage
    ]
    data_dir = write_inputs(
        tmp_path,
        shipments=lines,
        historical_weather=history,
        geocode_responses=responses,
    )
    assert_same_rows(
        weather.borrow_nearby_weather(spark, data_dir),
        brute_force.borrow_nearby_weather(data_dir),
    )
    assert 0 < sum(daily_search_counts) < len(lines) / 10


def test_clusters_merge_into_one_zone_only_if_a_pair_is_within_distance_threshold(
    spark, tmp_path
):
    # Each cluster is 1.1 km wide; the first gap is 4.9 km and the second 5.1 km.
    cluster_points = [
        point
        for seed, lon in enumerate((0, 0.054, 0.11))
        for point in random_points_near(seed, 150, 0, lon, 0.005)
    ]
    data_dir = write_inputs(
        tmp_path,
        hubs=to_hub_rows(cluster_points + random_points_near(9, 150, 60, 180, 0.4)),
    )
    expected = brute_force.hub_weather_zones(data_dir)
    assert {150, 300} <= {row["zone_size"] for row in expected}
    assert_same_rows(places.hub_weather_zones(spark, data_dir), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_label_long_chains_with_min_node_id(spark, shuffled):
    nodes = random.Random(0).sample(range(150), 150) if shuffled else list(range(150))
    edges = [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (700, 700)]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a int, b int")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 150), 0) | {501: 500}
