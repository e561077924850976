"""Streaming jobs over the transaction logs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import logs, spending
from riskloom.operators.measures import aggregate_per_user, select_aggregates
from riskloom.operators.reshape import aggregate, melt
from riskloom.runtime import storage
from riskloom.schema import AMOUNT, CATEGORY_COLUMNS, TEST, TRAIN, USER
from riskloom.streaming import base
from riskloom.streaming.base import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    start_upsert_stream,
    read_stream,
)

_RUNNING_STATISTICS = (
    "user_amount_cnt",
    "user_amount_sum",
    "user_amount_min",
    "user_amount_max",
    "user_amount_mean",
    "user_amount_std",
    "user_trans_ip_null_cnt",
    "user_max_time",
)


def clean_transaction_stream(
    spark: SparkSession, input_dir: str, pace: Pace
) -> DataFrame:
    """Union the deduplicated train stream with the test stream, fill missing categories and add time columns."""
    session = base.create_stateful_session(spark)
    train_df = base.deduplicate_stream(
        read_stream(session, input_dir, "train_trans", pace)
    )
    combined_df = logs.union_logs(
        {TRAIN: train_df, TEST: read_stream(session, input_dir, "test_trans", pace)}
    )
    return logs.fill_and_time(combined_df.select(logs.SOURCE, *train_df.columns))


def start_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Append every cleaned transaction to a table, exactly once."""
    cleaned_df = clean_transaction_stream(spark, input_dir, pace)
    path = storage.join_path(output_dir, "table")
    query = base.start(
        cleaned_df.writeStream.format("parquet").option("path", path), output_dir, pace
    )
    return StreamJob(query, lambda: spark.read.schema(cleaned_df.schema).parquet(path))


def start_amount_statistics(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain running spending statistics per user, using the same definitions as the batch features."""
    aggregates = [
        *spending.amount_statistics(),
        *spending.null_statistics(),
        spending.last_time(),
    ]
    stats_df = aggregate_per_user(
        clean_transaction_stream(spark, input_dir, pace),
        select_aggregates(aggregates, *_RUNNING_STATISTICS),
    )
    return start_upsert_stream(spark, stats_df, [USER], output_dir, pace)


def start_category_features(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain spending statistics and the latest transaction time per user and category value."""
    cleaned_df = clean_transaction_stream(spark, input_dir, pace)
    unpivoted_df = melt(
        cleaned_df,
        [USER, AMOUNT, logs.SECONDS],
        {c: c for c in CATEGORY_COLUMNS},
        "column_name",
        "category",
    )
    agg_exprs = {
        "amount_count": f"count({AMOUNT})",
        **{
            f"amount_{name}": f"coalesce({name}({AMOUNT}), 0)"
            for name in ("sum", "max", "min")
        },
        "timestamp_max": f"coalesce(max({logs.SECONDS}), 0)",
    }
    keys = [USER, "column_name", "category"]
    return start_upsert_stream(
        spark, aggregate(unpivoted_df, keys, agg_exprs), keys, output_dir, pace
    )
