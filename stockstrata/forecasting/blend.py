"""Blend three forecasts using weights fitted per material group with ridge regression."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal
from stockstrata.functions.measures import (
    absolute_error,
    zero_if_null,
    weighted_accuracy,
)
from stockstrata.kpi.demand import with_material_group
from stockstrata.lake import Lake
from stockstrata.operators.lookup import lookup
from stockstrata.silver.tables import DEMAND_ACTUAL, FORECAST_CANDIDATES
from stockstrata.storage.staging import materialize

TEST_START = date(2025, 1, 1)
RIDGE_PENALTY = 1.0

# Maps each weight column to its forecast column.
WEIGHTS = {
    "w_consensus": "consensus_demand",
    "w_ibp": "ibp_forecast",
    "w_statistical": "statistical_forecast",
}


def fit_ridge(
    train_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit ridge regression per group (no intercept), returning ``train_count`` and ``weights``.

    The normal equations are sums, so groups of any size are partially aggregated before the
    shuffle. Each group's system is then solved within a single row by Gauss-Jordan elimination.
    No pivoting is needed because the penalty makes the matrix positive definite.
    """
    terms = [F.col(name).cast("double") for name in (*features, target)]
    equations = [f"equation_{index}" for index in range(len(features))]
    sums = [
        F.array(
            *(
                F.sum(terms[i] * term) + (penalty if i == j else 0)
                for j, term in enumerate(terms)
            )
        ).alias(equation)
        for i, equation in enumerate(equations)
    ]
    system = train_df.groupBy(group_col).agg(F.count("*").alias("train_count"), *sums)
    for pivot, pivot_equation in enumerate(equations):
        # Exact pivots are >= the penalty; clamp against rounding with very large, equal features.
        divisor = F.greatest(F.col(pivot_equation)[pivot], F.lit(penalty))
        scaled = [F.col(pivot_equation)[j] / divisor for j in range(len(terms))]
        reduced = {
            name: F.array(
                *(F.col(name)[j] - F.col(name)[pivot] * x for j, x in enumerate(scaled))
            )
            for name in equations
        }
        system = system.withColumns(reduced | {pivot_equation: F.array(*scaled)})
    solution = F.array(*(F.col(name)[len(features)] for name in equations))
    return system.select(group_col, "train_count", solution.alias("weights"))


def blend_model(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    test_start: date = TEST_START,
) -> DataFrame:
    """Fit and evaluate a forecast blend per material group using a time-based train/test split.

    Returns the weights and the test set accuracy of both the blend and the consensus forecast.
    """
    lake = Lake(spark, landing_dir, warehouse_dir)
    join_keys = ["material", "market", "period_date"]
    sales = lake.silver(DEMAND_ACTUAL, *join_keys, "actual_qty")
    joined = lookup(
        sales, lake.silver(FORECAST_CANDIDATES), join_keys, how="inner"
    ).dropna()
    enriched = with_material_group(joined.withColumnRenamed("material", "matnr"), lake)
    examples = materialize(enriched.drop("matnr", "market"))
    is_training = F.col("period_date") < date_literal(test_start)

    models = fit_ridge(
        examples.where(is_training),
        "matkl",
        list(WEIGHTS.values()),
        "actual_qty",
        RIDGE_PENALTY,
    )
    weights = [F.col("weights")[index] for index in range(len(WEIGHTS))]
    blend = sum(
        weight * F.col(forecast) for weight, forecast in zip(weights, WEIGHTS.values())
    )
    test_df = lookup(examples.where(~is_training), models, ["matkl"], null_matches=True)
    test_metrics = test_df.groupBy("matkl").agg(
        F.count("*").alias("test_count"),
        F.sum("actual_qty").alias("sold"),
        F.sum(absolute_error("actual_qty", blend)).alias("blend_error"),
        F.sum(absolute_error("actual_qty", "consensus_demand")).alias(
            "consensus_error"
        ),
    )
    return lookup(models, test_metrics, ["matkl"], null_matches=True).select(
        "matkl",
        "train_count",
        zero_if_null("test_count").alias("test_count"),
        *(weight.alias(name) for weight, name in zip(weights, WEIGHTS)),
        weighted_accuracy("sold", "blend_error").alias("fca_blend"),
        weighted_accuracy("sold", "consensus_error").alias("fca_consensus"),
    )
