"""Test the three models against NumPy references on sample, edge-case and empty data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from stockstrata.crosscheck import get_query
from stockstrata.forecasting.blend import blend_model, fit_ridge
from stockstrata.forecasting.rejection import rejection_risk
from stockstrata.forecasting.smoothing import smoothing_baseline
from stockstrata.operators.combine import literal_rows
from tests.comparison import run_sql, collect_sorted_tuples


@pytest.fixture(params=["small", "odd", "empty"])
def landing_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_landing")


def query_reference_rows(name: str, landing_dir: str) -> list[dict]:
    return run_sql(get_query(name), landing_dir)[1]


def load_material_groups(landing_dir: str) -> dict[str, str]:
    materials = query_reference_rows("current_materials", landing_dir)
    return {row["matnr"]: row["matkl"] for row in materials if row["matnr"] is not None}


def assert_close(
    result_df, num_key_columns: int, expected: dict, tolerance: float
) -> None:
    rows = collect_sorted_tuples(result_df)
    assert len(rows) == len(expected)
    assert {row[:num_key_columns] for row in rows} == expected.keys()
    for row in rows:
        actual, desired = np.array(
            [row[num_key_columns:], expected[row[:num_key_columns]]], float
        )
        np.testing.assert_allclose(actual, desired, rtol=tolerance, atol=tolerance)


def fit_exponential_smoothing(history: list[float]) -> tuple:
    fits = []
    for alpha in np.arange(1, 10) / 10:
        level, squared_error = history[0], 0.0
        for value in history[1:]:
            squared_error += (value - level) ** 2
            level += alpha * (value - level)
        fits.append((squared_error, alpha, level))
    error, alpha, level = next(
        fit for fit in fits if fit[0] <= min(fits)[0] * (1 + 1e-9)
    )
    steps = len(history) - 1
    return len(history), alpha, level, np.sqrt(error / steps) if steps else None


def test_smoothing_matches_iterative_reference(spark, landing_dir):
    series = defaultdict(dict)
    for row in query_reference_rows("current_sales", landing_dir):
        *key, month = row["material"], row["market"], row["period_date"]
        if None not in (*key, month) and 2015 <= month.year <= 2025:
            series[tuple(key)][month.year * 12 + month.month] = float(
                row["actual_qty"] or 0
            )
    expected = {
        key: fit_exponential_smoothing(
            [sales.get(month, 0.0) for month in range(min(sales), 2026 * 12 + 1)]
        )
        for key, sales in series.items()
    }
    assert_close(smoothing_baseline(spark, landing_dir), 2, expected, 1e-9)


def test_blend_matches_closed_form_ridge_regression(spark, landing_dir):
    def load_rows_by_key(name: str) -> dict:
        rows = query_reference_rows(name, landing_dir)
        return {
            (row["material"], row["market"], row["period_date"]): row for row in rows
        }

    sales = load_rows_by_key("current_sales")
    groups = load_material_groups(landing_dir)
    training = defaultdict(list)
    testing = defaultdict(list)
    for key, plan in load_rows_by_key("current_plans").items():
        example = [
            plan["consensus_demand"],
            plan["ibp_forecast"],
            plan["statistical_forecast"],
        ]
        example.append(sales.get(key, {}).get("actual_qty"))
        if None not in (*key, *example):
            (training if key[2].year < 2025 else testing)[groups.get(key[0])].append(
                example
            )

    expected = {}
    for group, examples in training.items():
        train, test = (
            np.array(rows, float).reshape(-1, 4) for rows in (examples, testing[group])
        )
        gram = train.T @ train
        weights = np.linalg.solve(gram[:3, :3] + np.eye(3), gram[:3, 3])
        actuals = test[:, 3]
        accuracies = [
            (
                1 - np.abs(actuals - forecast).sum() / actuals.sum()
                if actuals.sum()
                else None
            )
            for forecast in (test[:, :3] @ weights, test[:, 0])
        ]
        expected[(group,)] = (len(train), len(test), *weights, *accuracies)
    assert_close(blend_model(spark, landing_dir), 1, expected, 1e-7)


def test_ridge_handles_large_collinear_features(spark):
    train_df = literal_rows(
        spark, [("g", 2**40, 2**40, 2**40)], "g string, a long, b long, y long"
    )
    weights = fit_ridge(train_df, "g", ["a", "b"], "y", 1.0).first()["weights"]
    assert sum(weights) == pytest.approx(1)


def fit_logistic_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
    return weights


def test_rejection_risk_matches_newton_logistic_regression(spark, landing_dir):
    codes = {
        row["prueflos"]: row["ud_code"]
        for row in query_reference_rows("standing_decisions", landing_dir)
    }
    groups = load_material_groups(landing_dir)
    lots = [
        row
        for row in query_reference_rows("current_lots", landing_dir)
        if row["prueflos"] is not None
    ]
    labels = [
        {"R": True, "A": False}.get(codes.get(lot["prueflos"], "?")[0]) for lot in lots
    ]
    train_mask = [
        label is not None and (lot["ersteldat"] or date.max) < date(2025, 7, 1)
        for lot, label in zip(lots, labels)
    ]
    lot_attrs = [
        set(enumerate([lot["werk"], lot["art"], groups.get(lot["matnr"])]))
        for lot in lots
    ]
    categories = list(set().union(*lot_attrs))
    risks = []
    if lots:
        features = np.array(
            [
                [1, *(category in attrs for category in categories)]
                for attrs in lot_attrs
            ],
            float,
        )
        weights = fit_logistic_newton(
            features[train_mask], np.array(labels)[train_mask].astype(float)
        )
        risks = 1 / (1 + np.exp(-features @ weights))
    expected = {
        (lot["prueflos"],): row
        for lot, row in zip(lots, zip(labels, train_mask, risks))
    }
    assert_close(rejection_risk(spark, landing_dir), 1, expected, 1e-6)


def test_risk_is_null_when_training_data_has_one_class(spark, landing):
    lots = {"1": "20250101", "2": "20250701"}
    landing.add(
        "qals", *({"prueflos": lot, "ersteldat": day} for lot, day in lots.items())
    )
    landing.deliver("qave.csv", "prueflos,vcode\n1,A\n2,R\n")
    scored_df = rejection_risk(spark, landing.dir)
    assert collect_sorted_tuples(scored_df) == [
        ("1", False, True, None),
        ("2", True, False, None),
    ]
