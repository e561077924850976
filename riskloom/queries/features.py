"""Queries that join profiles with logs, build the model input and screen features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import recipe
from riskloom.operators import activity, auc, logs, profiles, spending, wide
from riskloom.operators.folds import FOLD, assign_folds
from riskloom.operators.measures import (
    aggregate_per_user,
    compute_user_features,
    select_aggregates,
)
from riskloom.operators.packed import PackedFeatures
from riskloom.operators.reshape import join_blocks, alias_expressions, union_by_name
from riskloom.plans import cohort, drift
from riskloom.plans.feature_tables import (
    ModelInput,
    write_feature_history,
    write_feature_table,
)
from riskloom.runtime.workspace import create_unique_folder
from riskloom.schema import AMOUNT, LABEL, LOG_TABLES, NUMERIC_COLUMNS, USER
from riskloom.sources.tables import Inputs


def feature_block_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spending totals (overall and after day 15), amount standard deviation and operation count."""
    inputs = Inputs(spark, data_dir)
    labels_df, test_users_df, *_ = inputs.tables(
        "train_label", "test_base", *LOG_TABLES
    )
    users_df = union_by_name(
        [
            labels_df.select(USER, LABEL),
            test_users_df.select(USER).join(labels_df, USER, "left_anti"),
        ]
    )
    measures = [
        *select_aggregates(
            spending.amount_statistics(),
            "user_amount_sum",
            "user_amount_cnt",
            "user_amount_std",
        ),
        *spending.slice_statistics(spending.day_slices([15]), ["sum", "cnt"]),
    ]
    amounts_df = compute_user_features(
        cohort.load_transaction_log(inputs), measures, logs.clean_transactions
    )
    return join_blocks(
        users_df,
        amounts_df,
        activity.operation_counts(cohort.load_operation_log(inputs)),
    )


def activity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six ratio features per user from spending, operations and profile counters."""
    all_users = cohort.Cohort.everyone(Inputs(spark, data_dir))
    totals = select_aggregates(
        spending.amount_statistics(), "user_amount_sum", "user_amount_cnt"
    )
    active_days = spending.distinct_counts([logs.DAY])
    amounts_df = compute_user_features(
        all_users.transactions, [*totals, *active_days], logs.clean_as_doubles
    )
    joined_df = join_blocks(
        all_users.profiles, amounts_df, activity.operation_counts(all_users.operations)
    )
    return joined_df.selectExpr(
        USER, *alias_expressions(profiles.ratio_expressions(recipe.ACTIVITY_RATIOS))
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature table and return its non-null values in long format, as its schema is data-dependent."""
    return PackedFeatures.of(
        write_feature_table(spark, data_dir, create_unique_folder(spark, "features"))
    ).to_cells()


def model_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables and return each user's split, feature counts and target encodings."""
    return ModelInput.write(
        spark, data_dir, create_unique_folder(spark, "model-input")
    ).describe_users()


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage and range of each model feature in the train and test splits."""
    return ModelInput.write(
        spark, data_dir, create_unique_folder(spark, "model-input")
    ).describe_features()


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's point-in-time spending and activity features as of the end of each active day."""
    return write_feature_history(
        spark, data_dir, create_unique_folder(spark, "history")
    )


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the train tables' values and tokens, and use them to report unseen values in the test tables."""
    inputs = Inputs(spark, data_dir)
    fit_dir = create_unique_folder(spark, "known-values")
    drift.fit_and_save_known_values(cohort.Cohort.training(inputs), fit_dir)
    return drift.report_unseen_values(spark, fit_dir, cohort.Cohort.new_users(inputs))


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model fold, using each numeric profile column as a risk score."""
    users_df = assign_folds(
        cohort.labelled_users(Inputs(spark, data_dir)), {FOLD: recipe.MODEL_SEED}
    )
    return auc.fold_auc(users_df, NUMERIC_COLUMNS, recipe.FOLDS)


def auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of AUC across folds, using each distinct count as a risk score."""
    inputs = Inputs(spark, data_dir)
    labels_df, *_ = inputs.tables("train_label", "train_trans", "test_trans")
    counts_df = compute_user_features(
        cohort.load_transaction_log(inputs),
        spending.distinct_counts(),
        logs.fill_and_time,
    )
    users_df = assign_folds(labels_df, {FOLD: recipe.MODEL_SEED}).join(counts_df, USER)
    return auc.summarize_folds(
        auc.fold_auc(users_df, wide.feature_names(counts_df), recipe.FOLDS),
        ["score_name"],
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC to within 0.002, using the total, mean and maximum amount as risk scores."""
    inputs = Inputs(spark, data_dir)
    labels_df, *_ = inputs.tables("train_label", "train_trans", "test_trans")
    score_columns = ("user_amount_sum", "user_amount_mean", "user_amount_max")
    transactions_df = logs.clean_as_doubles(
        cohort.load_transaction_log(inputs).filter(f"{AMOUNT} IS NOT NULL")
    )
    scores_df = aggregate_per_user(
        transactions_df, select_aggregates(spending.amount_statistics(), *score_columns)
    )
    return auc.estimate_auc(scores_df.join(labels_df, USER), score_columns)
