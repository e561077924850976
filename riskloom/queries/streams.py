"""Queries that run a streaming job over the available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.settings import DEFAULT_SETTINGS, BoostingSettings
from riskloom.operators.target_encoding import TargetMeans, profile_categories
from riskloom.plans import cohort, deployment
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.workspace import materialize, create_unique_folder
from riskloom.schema import USER
from riskloom.sources.tables import Inputs
from riskloom.streaming import activity, scoring, transactions


def stream_transaction_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming transactions: deduplicate training rows, fill null categories and add time columns."""
    return transactions.start_cleaning(
        spark, data_dir, create_unique_folder(spark, "stream")
    ).result()


def stream_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running amount statistics per user."""
    return transactions.start_amount_statistics(
        spark, data_dir, create_unique_folder(spark, "stream")
    ).result()


def stream_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running amount statistics and the latest event time per user and category value."""
    return transactions.start_category_features(
        spark, data_dir, create_unique_folder(spark, "stream")
    ).result()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running daily operation counts, maximum daily count and number of active days."""
    return activity.start_daily_activity(
        spark, data_dir, create_unique_folder(spark, "stream")
    ).result()


def stream_log_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running overlap between each user's operation and transaction IP addresses."""
    return activity.start_address_overlap(
        spark, data_dir, create_unique_folder(spark, "stream")
    ).result()


def stream_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit target means on the labelled users, save them, and use them to encode incoming test profiles."""
    encoder_dir = create_unique_folder(spark, "target-means")
    TargetMeans.fit(
        cohort.labelled_users(Inputs(spark, data_dir)), profile_categories()
    ).save(encoder_dir)
    return scoring.start_target_encoding(
        spark, encoder_dir, data_dir, create_unique_folder(spark, "stream")
    ).result()


def stream_risk_scoring(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save a model, then use it to update the test users' scores as their rows arrive.

    ``batch_prob`` is the same model's batch score over the full tables, which the streaming score must match.
    """
    model_dir = create_unique_folder(spark, "model")
    deployment.train(spark, data_dir, model_dir, settings)
    model = deployment.RiskModel.load(spark, model_dir)
    stream_scores_df, batch_scores_df = run_in_parallel(
        spark,
        lambda: scoring.start_risk_scoring(
            spark, model, data_dir, create_unique_folder(spark, "stream")
        ).result(),
        lambda: materialize(
            model.score(cohort.Cohort.new_users(Inputs(spark, data_dir))),
            "batch_scores",
        ),
    )
    return stream_scores_df.join(
        batch_scores_df.selectExpr(USER, "prob AS batch_prob"), USER, "left"
    )
