"""Fit, truncate and score a single MLlib gradient-boosted tree model."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.model.settings import BoostingSettings
from riskloom.model.vectors import VECTOR
from riskloom.runtime import workspace
from riskloom.schema import LABEL


def fit_model(
    users: DataFrame, settings: BoostingSettings, trees: int, seed: int
) -> GBTClassificationModel:
    """Fit ``trees`` trees with logistic loss. ``users`` must have a label and a feature vector."""
    workspace.enable_checkpoints(users.sparkSession)
    return GBTClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL,
        maxIter=trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.tree_depth,
        minInstancesPerNode=settings.min_leaf_users,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        maxBins=settings.max_bins,
        seed=seed,
    ).fit(users)


def truncate_model(
    spark: SparkSession, model: GBTClassificationModel, trees: int
) -> GBTClassificationModel:
    """Return the model truncated to ``trees`` rounds, keeping its params. The JVM constructor has no Python wrapper."""
    if trees == model.getNumTrees:
        return model
    java_class = getattr(
        spark._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    java_model = model._java_obj
    trees_and_weights = java_model.trees()[:trees], java_model.treeWeights()[:trees]
    return model._copyValues(
        GBTClassificationModel(
            java_class(
                model.uid, *trees_and_weights, model.numFeatures, model.numClasses
            )
        )
    )


def has_tree_prefix(
    spark: SparkSession, model: GBTClassificationModel, shorter: GBTClassificationModel
) -> bool:
    """Return whether the first trees of ``model`` exactly match those of ``shorter``."""
    truncated_model = truncate_model(spark, model, shorter.getNumTrees)
    return (
        truncated_model.toDebugString.partition("\n")[2]
        == shorter.toDebugString.partition("\n")[2]
    )


def with_probability(
    users: DataFrame, model: GBTClassificationModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of label 1 as ``output_col``. The model is copied, so threads can share it."""
    scored_df = model.copy().transform(users)
    return scored_df.select(
        *users.columns, vector_to_array("probability")[1].alias(output_col)
    )


def margin_steps(
    users: DataFrame, model: GBTClassificationModel, rounds: range
) -> DataFrame:
    """Replace the feature vector with ``steps``, the margin contribution of each tree in ``rounds`` (1-based)."""
    trees = model._java_obj.trees()
    weights = model._java_obj.treeWeights()
    scored_df, step_exprs = users, []
    for round_num in rounds:
        scored_df = (
            DecisionTreeRegressionModel(trees[round_num - 1])
            .setPredictionCol(f"tree_{round_num}")
            .transform(scored_df)
        )
        step_exprs.append(f"{weights[round_num - 1]!r}D * tree_{round_num}")
    return scored_df.selectExpr(
        *users.drop(VECTOR).columns, f"array({', '.join(step_exprs)}) AS steps"
    )


def get_feature_importances(
    model: GBTClassificationModel, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's share of the model's total split gain, or 0 if it is never used in a split."""
    return dict(zip(features, model.featureImportances.toArray().tolist(), strict=True))
