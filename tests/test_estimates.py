"""Tests for sketches, sampling and iterative estimates against exact results computed with NumPy."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from latelane.models.city_factors import city_risk_factors
from latelane.operators import sampling, sketches
from latelane.queries import estimates, places
from latelane.queries.plain_sql import load_sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_order_line,
    read_rows,
    collect_rows,
    run_sql,
)

ORDER_LINES_SQL = load_sql("lines")


def lane_of(row):
    return row["order_region"], row["shipping_mode"]


def test_finds_frequent_cities_among_many_rare_cities(spark):
    cities = (
        ["Early"] * 100
        + [f"Rare {i}" for i in range(9701)]
        + ["Almost"] * 99
        + ["Late"] * 100
    )
    lines_df = make_input_df(
        spark, "shipments", [{"order_city": city} for city in cities + [None] * 5000]
    )
    for partitioned_df in (lines_df.coalesce(1), lines_df.repartition(7)):
        assert dict(sketches.find_frequent_cities(partitioned_df).collect()) == {
            "Early": 100,
            "Late": 100,
        }


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact_counts_sql = f"""
        SELECT ['region_month', 'region', '', 'all'][1 + grouping(order_region, order_month)],
               order_region, order_month,
               count(DISTINCT order_id), count(DISTINCT if(late = 1, order_id, NULL)), count(DISTINCT order_city)
        FROM ({ORDER_LINES_SQL}) GROUP BY ROLLUP (order_region, order_month)"""
    expected, actual = (
        {tuple(row.values())[:3]: list(row.values())[3:] for row in rows}
        for rows in (
            run_sql(data_dir, exact_counts_sql),
            collect_rows(estimates.approx_distinct_orders(spark, data_dir)),
        )
    )
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(counts, rel=0.04)
        for key, counts in expected.items()
    )


def test_approx_sales_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = run_sql(
        data_dir,
        f"SELECT shipping_mode, late, list(sales) s FROM ({ORDER_LINES_SQL}) WHERE sales NOTNULL GROUP BY ALL",
    )
    sales_by_group = {
        (group["shipping_mode"], group["late"]): group["s"] for group in groups
    }
    actual = collect_rows(estimates.approx_sales_percentiles(spark, data_dir))
    assert len(actual) == len(sales_by_group)
    for row in actual:
        values = sales_by_group[row["shipping_mode"], row["is_late"]]
        assert row["n"] == len(values)
        for percentile in (50, 90, 99):
            estimate, rank_tolerance = row[f"p{percentile}"], 0.001 * len(values) + 1
            lower_rank = sum(value < estimate for value in values)
            upper_rank = sum(value <= estimate for value in values)
            assert (
                lower_rank < upper_rank
                and lower_rank - rank_tolerance
                <= percentile / 100 * len(values)
                <= upper_rank + rank_tolerance
            )


def test_stratified_sample_fills_each_lane_quota_with_input_rows(spark, data_dir):
    lines = read_rows(data_dir, "shipments")
    sample = collect_rows(
        estimates.stratified_dashboard_sample(spark, data_dir, per_lane=40)
    )
    lane_sizes = Counter(map(lane_of, lines))
    assert Counter(map(lane_of, sample)) == {
        lane: min(size, 40) for lane, size in lane_sizes.items()
    }
    assert all(
        row.pop("weight") == pytest.approx(max(1, lane_sizes[lane_of(row)] / 40))
        for row in sample
    )
    assert not Counter(tuple(row.values()) for row in sample) - Counter(
        tuple(row.values()) for row in lines
    )


def test_stratified_sample_is_unbiased_for_duplicates_and_deterministic_per_seed(spark):
    lines_df = make_input_df(
        spark, "shipments", [{"order_id": max(i, 2999)} for i in range(9000)]
    )

    def count_sampled_order_ids(df, seed):
        return Counter(
            row.order_id for row in sampling.stratified_sample(df, 600, seed).collect()
        )

    baseline_counts = count_sampled_order_ids(lines_df, 1)
    assert (
        baseline_counts
        == count_sampled_order_ids(lines_df.repartition(5), 1)
        != count_sampled_order_ids(lines_df, 2)
    )
    assert 160 < baseline_counts[2999] < 240


def test_stratified_sample_preserves_lane_late_rates_and_represents_rare_rows(spark):
    lines = [
        make_order_line(1 + (n < 5), 1, order_id=n, order_region=f"Region {lane}")
        for lane in range(400)
        for n in range(40)
    ]
    sample_df = sampling.stratified_sample(
        make_input_df(spark, "shipments", lines), per_lane=10
    )
    late_per_lane = Counter(
        row.order_region for row in sample_df.where("order_id < 5").collect()
    )
    assert len(late_per_lane) == 400 and set(late_per_lane.values()) == {1, 2}
    assert late_per_lane.total() / 400 == pytest.approx(1.25, abs=0.07)


def test_risk_score_intervals_match_order_level_bootstrap(spark, data_dir):
    lanes = run_sql(
        data_dir,
        f"""SELECT order_region, shipping_mode, list([points, n]) AS orders
            FROM (SELECT order_region, shipping_mode, order_id, sum(70 * late + 3 * delay) AS points, count(*) AS n
                  FROM ({ORDER_LINES_SQL}) WHERE delay + order_id NOTNULL AND order_region || shipping_mode NOTNULL GROUP BY ALL)
            GROUP BY ALL HAVING count(*) > 30""",
    )
    actual = {
        lane_of(row): row
        for row in collect_rows(estimates.risk_score_intervals(spark, data_dir))
    }
    assert len(actual) == len(lanes)
    rng, mismatches = np.random.default_rng(0), 0
    for lane in lanes:
        orders, row = np.array(lane["orders"], float), actual[lane_of(lane)]
        score_sums, line_counts = (
            rng.multinomial(len(orders), [1 / len(orders)] * len(orders), 2000) @ orders
        ).T
        low, high = np.percentile(score_sums / line_counts, [2.5, 97.5])
        assert (row["order_count"], row["risk_score"]) == (
            len(orders),
            pytest.approx(np.divide(*orders.sum(axis=0))),
        )
        mismatches += max(
            abs(row["score_low"] - low), abs(row["score_high"] - high)
        ) > 0.01 + 0.2 * (high - low)
    assert mismatches <= 0.05 * len(lanes)


def reference_raking_estimates(data_dir, iterations):
    lines_pdf = pd.DataFrame(
        run_sql(
            data_dir,
            f"""SELECT market, order_month, shipping_mode, late, code
                FROM ({ORDER_LINES_SQL}) LEFT JOIN (SELECT order_city, date AS order_day, max(weather_code) AS code
                                          FROM historical_weather GROUP BY ALL) USING (order_city, order_day)""",
        ),
        columns=[*sampling.RAKING_MARGINS, "late", "code"],
    )
    sample_mask = lines_pdf.code.notna().to_numpy()
    weights = np.ones(sample_mask.sum())
    for margin in sampling.RAKING_MARGINS * iterations:
        category_ids = pd.factorize(lines_pdf[margin], use_na_sentinel=False)[0]
        weights *= (
            np.bincount(category_ids)[category_ids[sample_mask]]
            / np.bincount(category_ids[sample_mask], weights)[category_ids[sample_mask]]
        )
    sample_pdf = lines_pdf[sample_mask].assign(weight=weights)
    return [
        {
            "weather_condition": condition,
            "sample_rows": len(group),
            "weighted_shipments": group.weight.sum(),
            "weighted_late_pct": 100 * np.average(group.late, weights=group.weight),
        }
        for condition, group in sample_pdf.groupby(
            sample_pdf.code.map(brute_force.condition)
        )
    ]


def test_raking_aggregated_cells_matches_row_level_raking(spark, data_dir):
    assert_same_rows(
        estimates.reweight_weather_sample(spark, data_dir),
        reference_raking_estimates(data_dir, 20),
    )


def exact_city_factors(line_counts, late_counts):
    """Compute city risk factors from city-by-mode count matrices using Newton's method on the mode log rates."""
    line_counts = line_counts[:, late_counts.any(axis=0)]
    late_counts = late_counts[:, late_counts.any(axis=0)]
    smoothed_late = late_counts.sum(axis=1) + 30
    rates = late_counts.sum(axis=0) / line_counts.sum(axis=0)
    for _ in range(100):
        shares = line_counts * rates / (line_counts @ rates + 30)[:, None]
        hessian = np.diag(smoothed_late @ shares) - (shares.T * smoothed_late) @ shares
        step = np.linalg.solve(
            hessian, late_counts.sum(axis=0) - smoothed_late @ shares
        )
        rates = rates * np.exp(step / max(1, 2 * np.abs(step).max(initial=0)))
    return smoothed_late / (line_counts @ rates + 30)


def test_city_factors_match_reference_solution(spark, data_dir):
    rows = run_sql(
        data_dir, f"FROM ({ORDER_LINES_SQL}) WHERE order_city || shipping_mode NOTNULL"
    )
    city_index, mode_index = (
        {value: i for i, value in enumerate({row[key] for row in rows})}
        for key in ("order_city", "shipping_mode")
    )
    counts = np.zeros((2, len(city_index), len(mode_index)))
    for row in rows:
        counts[:, city_index[row["order_city"]], mode_index[row["shipping_mode"]]] += (
            1,
            row["late"],
        )
    expected = [
        {
            "order_city": city,
            "total_shipments": int(line_count),
            "late_shipments": int(late_count),
            "risk_factor": factor,
        }
        for city, line_count, late_count, factor in zip(
            city_index, *counts.sum(axis=2), exact_city_factors(*counts)
        )
    ]
    assert_same_rows(
        estimates.city_risk_factors(spark, data_dir), expected, tolerance=1e-5
    )


def test_city_factors_converge_for_high_volume_cities_with_little_mode_overlap(spark):
    line_counts = np.array([[10**9, 5, 0], [0, 10**8, 10**8], [40, 0, 7], [3, 3, 3]])
    late_counts = np.array(
        [[6 * 10**8, 0, 0], [0, 10**7, 9 * 10**7], [2, 0, 7], [3, 3, 3]]
    )
    rows = [
        (f"{city}", f"{mode}", int(n), int(late_counts[city, mode]), 0, 0)
        for (city, mode), n in np.ndenumerate(line_counts)
        if n
    ]
    metrics_df = spark.createDataFrame(
        rows,
        [
            "order_city",
            "shipping_mode",
            "total_shipments",
            "late_shipments",
            "delay_rows",
            "delay_sum",
        ],
    )
    actual = [
        row.risk_factor
        for row in city_risk_factors(metrics_df).orderBy("order_city").collect()
    ]
    assert actual == pytest.approx(
        exact_city_factors(line_counts, late_counts), rel=1e-4
    )


def test_city_factors_equal_one_without_late_shipments(spark):
    lines_df = make_input_df(
        spark,
        "shipments",
        [
            make_order_line(1, 1, order_city=city, shipping_mode="Road")
            for city in "AAB"
        ],
    )
    assert [row.risk_factor for row in city_risk_factors(lines_df).collect()] == [
        1.0,
        1.0,
    ]


def test_hub_sites_are_weighted_centroids_and_cost_no_more_than_top_six_cities(
    spark, data_dir
):
    volumes = Counter(row["order_city"] for row in read_rows(data_dir, "shipments"))
    city_coordinates = brute_force.get_city_coordinates(data_dir)
    points = {
        city: np.array(brute_force.point(*lat_lon))
        for city, lat_lon in city_coordinates.items()
        if volumes[city]
    }
    assignments = collect_rows(places.choose_weather_hubs(spark, data_dir))
    assert sorted(row["order_city"] for row in assignments) == sorted(points)
    assert all(
        row["shipment_count"] == volumes[row["order_city"]] for row in assignments
    )
    sites = {
        row["site_id"]: np.array(brute_force.point(row["site_lat"], row["site_lon"]))
        for row in assignments
    }
    assert sorted(sites) == list(range(1, len(sites) + 1)) and len(sites) <= 6
    weighted_sums = defaultdict(float)
    for row in assignments:
        point = points[row["order_city"]]
        assert point @ sites[row["site_id"]] == pytest.approx(
            max(point @ site for site in sites.values()), abs=1e-12
        )
        weighted_sums[row["site_id"]] += row["shipment_count"] * point
    assert all(
        sites[site_id] @ vector / np.linalg.norm(vector) >= np.cos(np.radians(0.1))
        for site_id, vector in weighted_sums.items()
    )

    def compute_cost(centroids):
        return sum(
            volumes[city] * min(((point - c) ** 2).sum() for c in centroids)
            for city, point in points.items()
        )

    top_cities = sorted(points, key=lambda city: (-volumes[city], city))[:6]
    assert (
        compute_cost(sites.values())
        <= compute_cost([points[city] for city in top_cities]) + 1e-9
    )
