"""Predict inspection lot rejection risk from historical usage decisions."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.functions.dates import date_literal
from stockstrata.kpi.demand import with_material_group
from stockstrata.lake import Lake
from stockstrata.silver.tables import LATEST_DECISION, QALS
from stockstrata.sources.definitions import ACCEPTED_PREFIX, REJECTED_PREFIX
from stockstrata.storage.staging import staged

TRAINING_END = date(2025, 7, 1)
FEATURES = ("werk", "art", "matkl")

_MAX_CATEGORIES = 2**31 - 1


def build_labelled_lots(lake: Lake, training_end: date) -> DataFrame:
    """Return each lot with its categorical features, label (null if undecided) and training flag."""
    lots = lake.silver(QALS, "prueflos", "matnr", "werk", "art", "ersteldat")
    joined = lots.dropna(subset="prueflos").join(
        lake.silver(LATEST_DECISION), "prueflos", "left"
    )
    decision_code = F.col("ud_code")
    rejected = F.when(decision_code.startswith(REJECTED_PREFIX), True).when(
        decision_code.startswith(ACCEPTED_PREFIX), False
    )
    is_training = F.isnotnull(rejected) & (
        F.col("ersteldat") < date_literal(training_end)
    )
    # Nulls are encoded as the feature name alone, which cannot collide with any "name=value".
    categories = F.array(*(F.concat_ws("=", F.lit(name), name) for name in FEATURES))
    return with_material_group(joined, lake).select(
        "prueflos",
        rejected.alias("rejected"),
        is_training.eqNullSafe(True).alias("is_training"),
        categories.alias("categories"),
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression model, or return None if either class is missing.

    Minimizes the total log loss plus half the sum of squared coefficients. Lots with the same
    features and label are aggregated into one weighted example, so the cost per iteration does not
    grow with the number of lots.
    """
    with staged(train_df.groupBy("categories", "rejected").count()) as examples:
        class_count, lot_count = examples.agg(
            F.count_distinct("rejected"), F.sum("count")
        ).first()
        if class_count < 2:
            return None
        vectorizer = CountVectorizer(
            inputCol="categories", outputCol="features", vocabSize=_MAX_CATEGORIES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / lot_count,
            standardization=False,
            maxIter=1000,
            tol=1e-14,
        )
        labelled = examples.withColumn("label", F.col("rejected").cast("double"))
        return Pipeline(stages=[vectorizer, regression]).fit(labelled)


def rejection_risk(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict each lot's rejection risk from its plant, inspection type and material group.

    The model is trained on labelled lots created before ``training_end``. Labels for later lots
    are returned alongside their scores for evaluation.
    """
    lots = build_labelled_lots(Lake(spark, landing_dir, warehouse_dir), training_end)
    model = fit(lots.where("is_training"))
    if model is None:
        scored = lots.withColumn("rejection_risk", F.lit(None).cast("double"))
    else:
        risk = vector_to_array("probability")[1]
        scored = model.transform(lots).withColumn("rejection_risk", risk)
    return scored.select("prueflos", "rejected", "is_training", "rejection_risk")
