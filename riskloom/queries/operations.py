"""Queries for per-user operation features: volume, IP addresses, sequences, tokens and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import activity
from riskloom.operators.embeddings import Embeddings
from riskloom.operators.qr_factors import COUNTS, TFIDF
from riskloom.operators.reshape import join_blocks, union_by_name
from riskloom.operators.sequences import build_event_sequences
from riskloom.operators.tokens import TokenCounts, count_tokens
from riskloom.plans import cohort
from riskloom.plans.features import build_embedding_block
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.storage import write_table
from riskloom.runtime.workspace import create_unique_folder
from riskloom.schema import LOG_TABLES
from riskloom.sources.tables import Inputs


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total operation count, daily maximum and mean per active day."""
    return activity.daily_activity(_load_operations(spark, data_dir))


def log_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five set overlap counts for each user's IPs and networks in the operation and transaction logs."""
    inputs = Inputs(spark, data_dir)
    inputs.tables(*LOG_TABLES)
    return activity.set_overlap(
        cohort.load_operation_log(inputs), cohort.load_transaction_log(inputs)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IP addresses and networks per user across all four logs."""
    return activity.estimate_distinct(
        union_by_name(Inputs(spark, data_dir).tables(*LOG_TABLES))
    )


def event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's operation types and modes as time-ordered, comma-separated strings, one per column."""
    return build_event_sequences(_load_operations(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token occurrences in each user's operation types and modes."""
    return count_tokens(_load_operations(spark, data_dir)).filter("token IS NOT NULL")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each user's tokens."""
    return TokenCounts.of(_load_operations(spark, data_dir)).tfidf()


def tfidf_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-dimensional SVD embedding per user and operation column from TF-IDF weights."""
    return _embed_all_users(spark, data_dir, TFIDF)


def count_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-dimensional SVD embedding per user and operation column from raw token counts."""
    return _embed_all_users(spark, data_dir, COUNTS)


def svd_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the four embeddings, and return their token loadings and singular values."""
    folder = create_unique_folder(spark, "embeddings")
    Embeddings.fit(TokenCounts.of(_load_operations(spark, data_dir))).save(folder)
    return Embeddings.load(spark, folder).report()


def embed_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed test users with a saved TF-IDF model fitted on the train log, and count unseen tokens."""
    train_df, test_df = Inputs(spark, data_dir).tables("train_op", "test_op")
    folder = create_unique_folder(spark, "embeddings")
    _, counts_df = run_in_parallel(
        spark,
        lambda: Embeddings.fit(TokenCounts.of(train_df), [TFIDF]).save(folder),
        lambda: count_tokens(test_df),
    )
    return Embeddings.load(spark, folder).embed(counts_df)


def operation_feature_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all 43 operation log features: daily activity and four embeddings."""
    operations_df = _load_operations(spark, data_dir)
    embeddings_df, _ = build_embedding_block(operations_df)
    features_df = join_blocks(activity.daily_activity(operations_df), embeddings_df)
    return write_table(
        features_df, create_unique_folder(spark, "block"), "operation_features"
    )


def _load_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.load_operation_log(Inputs(spark, data_dir))


def _embed_all_users(spark: SparkSession, data_dir: str, weighting: str) -> DataFrame:
    counts = TokenCounts.of(_load_operations(spark, data_dir))
    return Embeddings.fit(counts, [weighting]).embed(counts.rows).drop("unseen_tokens")
