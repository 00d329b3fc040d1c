"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from latelane import scaling
from latelane.models import classifier, delay, forecast, odds
from latelane.queries import estimates
from latelane.queries.plain_sql import load_sql
from latelane.schemas import ORDERED_AT, PROMISED_DAYS, ACTUAL_DAYS
from latelane.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_order_line,
    read_rows,
    collect_rows,
    run_sql,
)

CUTOFF = date(2024, 10, 1)
LINES = load_sql("lines")
PAIRS = load_sql("lines_with_weather")


def table(df):
    return df.toArrow().to_pandas()


def predict_shipping_mode_baseline(data_dir, modes, target):
    train_pdf = pd.DataFrame(
        run_sql(
            data_dir, f"FROM ({LINES}) WHERE delay NOTNULL AND order_day < '{CUTOFF}'"
        )
    )
    return modes.map(train_pdf.groupby("shipping_mode")[target].mean()).fillna(
        train_pdf[target].mean()
    )


def days_late(lines):
    return (lines.days_for_shipping_real - lines.days_for_shipment_scheduled).clip(
        lower=0
    )


def auc(is_late, scores):
    return (
        (scores.rank()[is_late].sum() - is_late.sum() * (is_late.sum() + 1) / 2)
        / is_late.sum()
        / (~is_late).sum()
    )


def test_classifier_beats_shipping_mode_baseline_and_reports_correct_metrics(
    spark, medium_dir
):
    evaluation = classifier.evaluate_holdout(
        read_input(spark, medium_dir, "shipments"), CUTOFF
    )
    scored = table(evaluation.predictions)
    is_late = days_late(scored) > 0
    baseline = predict_shipping_mode_baseline(medium_dir, scored.shipping_mode, "late")
    for metrics, scores in (
        (evaluation.model, scored.late_probability),
        (evaluation.baseline, baseline),
    ):
        expected = {
            "test_rows": len(scored),
            "auc": auc(is_late, scores),
            "brier": ((scores - is_late) ** 2).mean(),
        }
        assert metrics == pytest.approx(expected, abs=1e-4)
    assert (
        evaluation.model["auc"] > evaluation.baseline["auc"]
        and evaluation.model["brier"] < evaluation.baseline["brier"]
    )


def test_delay_model_is_no_worse_than_shipping_mode_baseline(spark, medium_dir):
    evaluation = delay.holdout(read_input(spark, medium_dir, "shipments"), CUTOFF)
    scored = table(evaluation.predictions)
    baseline = predict_shipping_mode_baseline(medium_dir, scored.shipping_mode, "delay")
    rmses = [
        np.sqrt(((predicted - days_late(scored)) ** 2).mean())
        for predicted in (scored.predicted_delay, baseline)
    ]
    assert [evaluation.model["rmse"], evaluation.baseline["rmse"]] == pytest.approx(
        rmses
    )
    assert rmses[0] <= 1.005 * rmses[1]


@pytest.mark.parametrize(
    "query, truth, most",
    [
        (estimates.late_classifier_holdout, "late AS is_late", 1),
        (estimates.delay_days_regression, "delay_days", 2**32),
    ],
)
def test_every_holdout_line_gets_a_prediction_in_range(
    spark, data_dir, query, truth, most
):
    expected = run_sql(
        data_dir,
        f"""SELECT order_id, {ORDERED_AT}, order_region, shipping_mode, {truth}
            FROM (SELECT *, try_cast(delay AS INTEGER) AS delay_days FROM ({LINES}))
            WHERE delay NOTNULL AND order_day >= '{CUTOFF}'""",
    )
    result = query(spark, data_dir)
    assert_same_rows(result.drop(result.columns[-1]), expected)
    assert table(result).iloc[:, -1].between(0, most).all()


def test_classifier_stays_calibrated_when_a_third_of_lines_are_duplicates(
    spark, medium_dir
):
    rows = read_rows(medium_dir, "shipments")
    duplicate = next(
        row for row in rows if (row[ACTUAL_DAYS], row[PROMISED_DAYS]) == (5, 4)
    )
    lines = make_input_df(
        spark, "shipments", rows + [duplicate] * (len(rows) // 2)
    ).dropna(subset=[ACTUAL_DAYS, PROMISED_DAYS])
    scored = table(classifier.score(classifier.train(lines), lines))
    errors = (scored.late_probability - (days_late(scored) > 0)).groupby(
        scored.shipping_mode
    )
    assert errors.mean()[errors.size() > 1000].abs().max() < 0.02


@pytest.mark.parametrize("copied_days", [None, (5, 4), (2, 4)])
def test_duplicate_lines_do_not_degrade_upcoming_scores_or_ranking(
    spark, medium_dir, copied_days
):
    rows = read_rows(medium_dir, "shipments")
    train_rows = (
        row for row in rows if row[ORDERED_AT] and row[ORDERED_AT].date() < CUTOFF
    )
    duplicates = [
        row
        for row in train_rows
        if (row[ACTUAL_DAYS], row[PROMISED_DAYS]) == copied_days
    ][:1] * (len(rows) // 2)
    lines = make_input_df(spark, "shipments", rows + duplicates).dropna(
        subset=[ACTUAL_DAYS, PROMISED_DAYS]
    )
    labelled_pdf = table(lines)
    late_by_mode = (days_late(labelled_pdf) > 0).groupby(labelled_pdf.shipping_mode)
    scored = table(
        classifier.score(
            classifier.train(lines), read_input(spark, medium_dir, "upcoming_shipments")
        )
    )
    scores = scored.groupby("shipping_mode").late_probability
    calibration_errors = (
        late_by_mode.mean()[late_by_mode.size() >= 1000]
        - scores.mean()[scores.size() >= 100]
    ).dropna()
    assert len(calibration_errors) >= 3 and calibration_errors.abs().max() < 0.12
    evaluation = classifier.evaluate_holdout(lines, CUTOFF)
    assert (
        evaluation.model["auc"] >= evaluation.baseline["auc"]
        and evaluation.model["brier"] <= 1.1 * evaluation.baseline["brier"]
    )


def test_delay_model_predicts_consistently_large_delays(spark):
    lines = [
        make_order_line(
            days + i % 3,
            1,
            shipping_mode=mode,
            **{ORDERED_AT: datetime(2024, 1, 1) + timedelta(i % 350)},
        )
        for mode, days in (("Sail", 500), ("Road", 1))
        for i in range(1050)
    ]
    evaluation = delay.holdout(make_input_df(spark, "shipments", lines), CUTOFF)
    assert evaluation.model["rmse"] <= 1.02 * evaluation.baseline["rmse"] < 1


def test_high_cardinality_feature_gets_one_coefficient_per_value(spark):
    common = {
        "shipping_mode": "Road",
        "order_city": "A",
        "order_item_quantity": 1,
        ORDERED_AT: datetime(2024, 1, 1),
    }
    lines = make_input_df(
        spark,
        "shipments",
        [
            make_order_line(1 + n % 2, 1, order_region=str(n), **common)
            for n in range(5000)
        ]
        * 2,
    )
    effects = classifier.train(lines).effects
    assert all((effects[f"order_region={n}"] > 0) == n % 2 for n in range(5000))
    history = make_input_df(
        spark, "historical_weather", [{"order_city": "A", "date": date(2024, 1, 1)}]
    )
    ratios = (
        odds.fit_late_odds_ratios(lines, history)
        .where("factor = 'order_region'")
        .collect()
    )
    assert len(ratios) == 5000 and all(
        (row.odds_ratio > 1) == int(row.factor_value) % 2 for row in ratios
    )


def test_odds_ratios_are_unchanged_when_history_exceeds_broadcast_limit(
    spark, monkeypatch
):
    common = {
        "order_region": "R",
        "shipping_mode": "Road",
        "order_city": "A",
        ORDERED_AT: datetime(2024, 1, 1),
    }
    lines = make_input_df(
        spark,
        "shipments",
        [
            make_order_line(n // 4, 1, order_item_quantity=n, **common)
            for n in range(12)
        ],
    )
    history = make_input_df(
        spark, "historical_weather", [{"order_city": "A", "date": date(2024, 1, 1)}] * 2
    )
    expected = collect_rows(odds.fit_late_odds_ratios(lines, history))
    assert [row["n"] for row in expected if row["factor"] == "order_size"] == [12, 12]
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(odds.fit_late_odds_ratios(lines, history), expected)


def test_holdout_labels_do_not_leak_into_training(spark):
    before_cutoff = {ORDERED_AT: datetime(2024, 9, 30)}
    train_rows = [
        make_order_line(actual_days, 1, order_region=region, **before_cutoff)
        for actual_days, region in zip((2, 2, 1, 1), "AABA")
    ]

    def predict_holdout(actual_days):
        holdout_rows = [
            make_order_line(
                actual_days,
                1,
                order_region=region,
                **{ORDERED_AT: datetime(2024, 10, 1)},
            )
            for region in "ABC"
        ]
        evaluation = classifier.evaluate_holdout(
            make_input_df(spark, "shipments", train_rows * 20 + holdout_rows), CUTOFF
        )
        return dict(
            evaluation.predictions.select("order_region", "late_probability").collect()
        )

    assert predict_holdout(actual_days=9) == pytest.approx(
        predict_holdout(actual_days=0)
    )


def test_saved_model_scores_match_in_memory_model(spark, data_dir, tmp_path):
    upcoming = read_input(spark, data_dir, "upcoming_shipments")
    expected_df = classifier.score(
        classifier.train(read_input(spark, data_dir, "shipments")), upcoming
    )
    actual_df = estimates.score_upcoming_with_model(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual_df, collect_rows(expected_df.select(*actual_df.columns)), tolerance=1e-6
    )
    assert table(actual_df).late_probability.between(0, 1).all()


def test_explanations_identify_injected_risk_factor(spark):
    rng = random.Random(0)

    def make_shipment(region, category):
        is_late = rng.random() < (0.9 if region == "Outback" else 0.3)
        return make_order_line(
            1 + is_late, 1, order_region=region, category_name=category
        )

    history = [
        make_shipment(rng.choice(["Outback", "Coast", "Hills"]), rng.choice("XYZ"))
        for _ in range(3000)
    ]
    upcoming = [
        {"line_id": n, **make_shipment(region, "X")}
        for n, region in enumerate(["Outback", "Coast", "Unseen", None])
    ]
    inputs = make_input_df(spark, "shipments", history), make_input_df(
        spark, "upcoming_shipments", upcoming
    )
    reasons = collect_rows(classifier.explain_predictions(*inputs))
    assert {row["line_id"] for row in reasons} == {0}
    assert [reasons[0][name] for name in ("reason_rank", "factor", "factor_value")] == [
        1,
        "order_region",
        "Outback",
    ]
    assert reasons[0]["odds_factor"] > 4


@pytest.mark.parametrize(
    "late_in_rain, least_gain, most_gain", [(0.9, 0.2, 0.4), (0.3, -0.05, 0.05)]
)
def test_weather_features_improve_auc_only_when_predictive(
    spark, late_in_rain, least_gain, most_gain
):
    rng = random.Random(1)
    rain_by_day = {
        date(2024, 1, 1) + timedelta(offset): rng.random() < 0.5
        for offset in range(366)
    }
    history = [
        {"order_city": "A", "date": day, "weather_code": 61 * rain}
        for day, rain in rain_by_day.items()
    ] * 2
    lines = [
        make_order_line(
            1 + (rng.random() < (late_in_rain if rain else 0.3)), 1, order_city=city
        )
        | {ORDERED_AT: datetime(day.year, day.month, day.day)}
        for day, rain in rain_by_day.items()
        for city in "A" * 20 + "B"
    ]
    baseline, with_weather = classifier.weather_lift(
        make_input_df(spark, "shipments", lines),
        make_input_df(spark, "historical_weather", history),
        CUTOFF,
    ).collect()
    assert (
        baseline.model,
        baseline.training_rows,
        baseline.test_rows,
        baseline.auc_gain,
    ) == ("orders_only", 274 * 20, 92 * 20, 0)
    assert least_gain < with_weather.auc_gain < most_gain


def test_odds_ratios_minimise_the_penalised_loss(spark, data_dir):
    rows = run_sql(
        data_dir,
        f"""SELECT order_region, shipping_mode, if(order_item_quantity > 5, 'bulk', 'small') AS order_size,
                   weather_condition, late
            FROM ({PAIRS}) WHERE delay + order_item_quantity NOTNULL AND order_region || shipping_mode NOTNULL""",
    )
    labels = np.array([row.pop("late") for row in rows])
    terms = sorted({term for row in rows for term in row.items()})
    design = np.array(
        [[1] + [row[factor] == value for factor, value in terms] for row in rows], float
    )
    weights, penalty = np.zeros(len(terms) + 1), np.diag(
        [0] + [0.001 * len(rows)] * len(terms)
    )
    for _ in range(30 if rows else 0):
        fitted = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * fitted * (1 - fitted)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (fitted - labels) + penalty @ weights
        )
    expected = [
        dict(
            factor=factor,
            factor_value=value,
            n=int(design[:, column].sum()),
            odds_ratio=np.exp(weights[column]),
        )
        for column, (factor, value) in enumerate(terms, 1)
    ]
    assert_same_rows(
        estimates.late_odds_model(spark, data_dir), expected, tolerance=0.002
    )


def test_forecast_reports_correct_actuals_and_is_comparable_to_mean_baseline(
    spark, data_dir
):
    expected = run_sql(
        data_dir,
        f"""WITH lines AS ({LINES})
            SELECT shipping_mode, order_day, (SELECT count(*) FROM lines l WHERE l.shipping_mode = m.shipping_mode
                                              AND l.order_day = m.order_day AND late = 1) AS actual_late, flat
            FROM (SELECT shipping_mode, DATE '{CUTOFF}' + unnest(range(28))::INTEGER AS order_day,
                         count(*) FILTER (late = 1 AND lines.order_day >= DATE '{CUTOFF}' - 28) / 28 AS flat
                  FROM lines WHERE shipping_mode NOTNULL AND lines.order_day < '{CUTOFF}'
                  GROUP BY shipping_mode HAVING count(*) > 30) m""",
    )
    baseline_error = sum(abs(row.pop("flat") - row["actual_late"]) for row in expected)
    result = estimates.late_volume_forecast(spark, data_dir)
    assert_same_rows(result.drop("forecast_late"), expected)
    assert (
        sum(abs(row.forecast_late - row.actual_late) for row in result.collect())
        <= 1.05 * baseline_error
    )


@pytest.mark.parametrize("freak_lines, tolerance", [(0, 6), (5000, 8)])
def test_forecast_learns_weekly_seasonality_from_pre_cutoff_data_only(
    spark, freak_lines, tolerance
):
    def get_late_count(day):
        return 0 if day >= CUTOFF else 20 if day.weekday() >= 5 else 100

    days = [CUTOFF + timedelta(offset) for offset in range(-200, 28)]
    rows = [
        make_order_line(
            2,
            1,
            shipping_mode="Road",
            **{ORDERED_AT: datetime(day.year, day.month, day.day)},
        )
        for day in days
        for _ in range(get_late_count(day))
    ]
    rows += rows[-1:] * freak_lines
    for row in forecast.late_volume_forecast(
        make_input_df(spark, "shipments", rows), CUTOFF
    ).collect():
        assert row.forecast_late == pytest.approx(
            get_late_count(row.order_day - timedelta(28)), abs=tolerance
        )


def test_forecast_adapts_to_sustained_level_shift(spark):
    rows = [
        make_order_line(
            2,
            1,
            shipping_mode="Road",
            **{ORDERED_AT: datetime(2024, 10, 1) + timedelta(offset)},
        )
        for offset in range(-600, 28)
        for _ in range(10 if offset < -40 else 50)
    ]
    forecast_rows = forecast.late_volume_forecast(
        make_input_df(spark, "shipments", rows), CUTOFF
    ).collect()
    assert [row.forecast_late for row in forecast_rows] == [50] * 28
