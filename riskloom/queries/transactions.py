"""Queries for per-user transaction features. Duplicate rows in the training log always count once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import recipe
from riskloom.operators import logs, pivots, spending
from riskloom.operators.measures import (
    Measure,
    aggregate_per_user,
    compute_user_features,
    select_aggregates,
)
from riskloom.plans import cohort
from riskloom.runtime.storage import write_table
from riskloom.runtime.workspace import create_unique_folder
from riskloom.sources.tables import Inputs


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine amount statistics per user, including the exact median and sample skewness."""
    return _compute_features(spark, data_dir, spending.amount_statistics())


def amount_after_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven amount statistics per user for transactions after each day cutoff (15, 10 and 7)."""
    return _compute_features(
        spark, data_dir, spending.slice_statistics(spending.day_slices())
    )


def amount_after_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven amount statistics per user for transactions after each of six hour-of-day cutoffs."""
    return _compute_features(
        spark, data_dir, spending.slice_statistics(spending.hour_slices())
    )


def amount_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven amount statistics per user and weekday (day offset modulo 7)."""
    return _compute_features(
        spark, data_dir, spending.slice_statistics(spending.weekday_slices())
    )


def approx_amount_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's overall and recent median amounts, with a relative rank error of 0.001."""
    count_measures = select_aggregates(spending.amount_statistics(), "user_amount_cnt")
    return _compute_features(
        spark,
        data_dir,
        [*count_measures, *spending.approx_medians(spending.day_slices())],
    )


def value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's non-null values per transaction column, before nulls are filled."""
    return aggregate_per_user(
        logs.deduplicate_sources(_load_transactions(spark, data_dir)),
        spending.value_counts(),
    )


def null_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and fraction of each user's transactions with a null IP address."""
    return aggregate_per_user(
        logs.deduplicate_sources(_load_transactions(spark, data_dir)),
        spending.null_statistics(),
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of days, categories, IP addresses and subnets per user."""
    return compute_user_features(
        _load_transactions(spark, data_dir),
        spending.distinct_counts(),
        logs.fill_and_time,
    )


def first_day_of_type(
    spark: SparkSession, data_dir: str, kind: str = recipe.WATCHED_TYPE
) -> DataFrame:
    """Return the first day on which each user made a transaction of the given type."""
    return aggregate_per_user(
        logs.with_times(_load_transactions(spark, data_dir)),
        [spending.first_day_of("type1", kind)],
    )


def last_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each user's latest transaction, in elapsed seconds."""
    return aggregate_per_user(
        logs.with_times(_load_transactions(spark, data_dir)), [spending.last_time()]
    )


def amount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's amounts by category value, write the wide table and return it in long format."""
    transactions_df = _load_transactions(spark, data_dir)
    pivot = pivots.amount_pivot(pivots.fit_categories(transactions_df))
    wide_df = compute_user_features(transactions_df, [pivot], logs.clean_transactions)
    return pivot.to_rows(
        write_table(wide_df, create_unique_folder(spark, "pivot"), "amount_pivot")
    )


def last_time_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's latest event time by type and subtype, write the wide table and return it in long format."""
    transactions_df = _load_transactions(spark, data_dir)
    pivot = pivots.last_time_pivot(
        pivots.fit_categories(transactions_df, recipe.LAST_TIME_COLUMNS)
    )
    wide_df = compute_user_features(transactions_df, [pivot], logs.fill_and_time)
    return pivot.to_rows(
        write_table(wide_df, create_unique_folder(spark, "pivot"), "last_time_pivot")
    )


def pivot_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the test users' amounts on the saved training categories, counting rows with unseen values."""
    train_df, test_df = Inputs(spark, data_dir).tables("train_trans", "test_trans")
    output_dir = create_unique_folder(spark, "pivot")
    pivots.save_categories(spark, pivots.fit_categories(train_df), output_dir)
    pivot = pivots.amount_pivot(pivots.load_categories(spark, output_dir))
    wide_df = compute_user_features(
        test_df, [pivot, *pivot.unseen_measures()], logs.fill_categories
    )
    return pivot.to_rows(write_table(wide_df, output_dir, "amount_pivot"))


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.load_transaction_log(Inputs(spark, data_dir))


def _compute_features(
    spark: SparkSession, data_dir: str, measures: Sequence[Measure]
) -> DataFrame:
    return compute_user_features(
        _load_transactions(spark, data_dir), measures, logs.clean_transactions
    )
