"""Model queries limited to ten boosting rounds, to smoke-test new data or a change end to end before a full run.

Ten trees rank users well enough to show that the features carry signal, but are not suitable for production.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.settings import QUICK_SETTINGS
from riskloom.queries import scoring, streams


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scoring pipeline with quick settings."""
    return scoring.risk_scores(spark, data_dir, QUICK_SETTINGS)


def cv_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fold models with quick settings."""
    return scoring.cv_train(spark, data_dir, QUICK_SETTINGS)


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC learning curves with quick settings."""
    return scoring.best_iteration(spark, data_dir, QUICK_SETTINGS)


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fold models' test scores with quick settings."""
    return scoring.ensemble_scores(spark, data_dir, QUICK_SETTINGS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain-based feature importances with quick settings."""
    return scoring.feature_importance(spark, data_dir, QUICK_SETTINGS)


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile-only model's out-of-fold scores with quick settings."""
    return scoring.oof_scores(spark, data_dir, QUICK_SETTINGS)


def multi_seed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring for two random seeds with quick settings."""
    return scoring.multi_seed_scores(spark, data_dir, QUICK_SETTINGS)


def top_feature_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the most important features with quick settings."""
    return scoring.top_feature_retrain(spark, data_dir, QUICK_SETTINGS)


def nested_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nested cross-validation with quick settings."""
    return scoring.nested_cv_auc(spark, data_dir, QUICK_SETTINGS)


def score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score threshold table with quick settings."""
    return scoring.score_cutoffs(spark, data_dir, QUICK_SETTINGS)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration bins with quick settings."""
    return scoring.score_calibration(spark, data_dir, QUICK_SETTINGS)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users using a saved model trained with quick settings."""
    return scoring.saved_model_scoring(spark, data_dir, QUICK_SETTINGS)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the scores of a saved model trained with quick settings."""
    return scoring.score_explanations(spark, data_dir, QUICK_SETTINGS)


def score_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the score CSV export with quick settings."""
    return scoring.score_csv_sink(spark, data_dir, QUICK_SETTINGS)


def importance_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature importance CSV export with quick settings."""
    return scoring.importance_csv_sink(spark, data_dir, QUICK_SETTINGS)


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming risk scoring with quick settings."""
    return streams.stream_risk_scoring(spark, data_dir, QUICK_SETTINGS)
