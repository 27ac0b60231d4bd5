"""Training, persistence and scoring of a binary classifier with Spark ML."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are bucketed to this many decimal places, which bounds the number of points on the ROC curve.
_SCORE_DECIMALS = 4


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a `features` vector column. Nulls become -2, a sentinel that trees can separate from all real values here."""
    values = F.array(*(value.cast("double") for value in features.values()))
    vector = array_to_vector(
        F.transform(values, lambda value: F.coalesce(value, F.lit(-2.0)))
    )
    attributes = [{"idx": index, "name": name} for index, name in enumerate(features)]
    metadata = {
        "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}
    }
    return df.select("*", vector.alias("features", metadata=metadata))


def train(training_df: DataFrame, label_col: str, model_dir: str) -> str:
    """Fit a random forest on `features` and the boolean `label_col`, save it under `model_dir` and return its path.

    Adds one synthetic row per class with negligible weight, so that training succeeds even on
    single-class or empty input. With empty input, the model predicts 0.5.
    """
    num_features = training_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)),
        F.expr("double(id)"),
        F.lit(1e-3),
    )
    weighted_df = training_df.selectExpr(
        "features", f"double({label_col}) AS label", "1d AS weight"
    ).union(prior_df)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    forest = RandomForestClassifier(
        weightCol="weight",
        numTrees=24,
        maxDepth=6,
        minInstancesPerNode=5,
        bootstrap=False,
        seed=0,
    )
    model_path = f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    forest.fit(weighted_df.withMetadata("label", label_metadata)).save(model_path)
    return model_path


def with_probability(df: DataFrame, output_col: str, model_path: str) -> DataFrame:
    """Add the positive-class probability predicted by the model at `model_path` as `output_col`."""
    scored_df = (
        RandomForestClassificationModel.read()
        .session(df.sparkSession)
        .load(model_path)
        .transform(df)
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def quality(
    scored_df: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Return class counts, ROC AUC, and precision and recall at a 0.5 threshold, for the labelled rows."""
    score_buckets = (
        scored_df.filter(f"{label_col} IS NOT NULL")
        .groupBy(F.expr(f"floor({score_col}, {_SCORE_DECIMALS}) AS score"))
        .agg(
            F.expr(f"count_if({label_col}) AS yes"),
            F.expr(f"count_if(NOT {label_col}) AS no"),
        )
        .withColumn("no_so_far", F.sum("no").over(Window.orderBy("score")))
    )
    true_positives = "sum(if(score >= 0.5, yes, 0))"
    metrics = score_buckets.selectExpr(
        "coalesce(sum(yes), 0) AS positives",
        "coalesce(sum(no), 0) AS negatives",
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS area_under_roc",
        f"try_divide({true_positives}, sum(if(score >= 0.5, yes + no, 0))) AS precision",
        f"try_divide({true_positives}, sum(yes)) AS recall",
    )
    return metrics.first().asDict()
