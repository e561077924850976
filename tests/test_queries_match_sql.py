"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from riskloom.queries import (
    features,
    features_sql,
    operations,
    operations_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    transactions,
    transactions_sql,
)
from riskloom.schema import SCHEMAS
from tests.support import assert_same_rows, run_sql, write_inputs

# Queries whose plan does not depend on input size.
SINGLE_PATH_QUERIES = {
    preparation.dedup_rows: preparation_sql.TRANSACTION_COPIES,
    preparation.fill_missing: preparation_sql.FILLED_VALUE_COUNTS,
    preparation.key_coverage: preparation_sql.USER_COVERAGE,
    preparation.ingest_transaction_files: preparation_sql.ACCEPTED_LINES,
    preparation.transaction_file_audit: preparation_sql.FILE_AUDIT,
    preparation.incremental_feature_merge: preparation_sql.MERGED_SPENDING,
    profiles.label_profile_join: profiles_sql.LABELLED_PROFILES,
    profiles.ordinal_decode: profiles_sql.DECODED_ORDINALS,
    profiles.segment_filter: profiles_sql.WATCHED_SEGMENT_USERS,
    profiles.profile_ratios: profiles_sql.PROFILE_QUOTIENTS,
    profiles.stratified_folds: profiles_sql.FOLD_ASSIGNMENTS,
    transactions.value_count: transactions_sql.VALUE_COUNTS,
    transactions.null_stats: transactions_sql.MISSING_ADDRESSES,
    transactions.first_day_of_type: transactions_sql.FIRST_DAY_OF_WATCHED_TYPE,
    transactions.last_event_time: transactions_sql.LAST_TIMES,
    operations.daily_activity: operations_sql.DAILY_ACTIVITY,
    operations.log_set_overlap: operations_sql.ADDRESS_OVERLAP,
    features.feature_block_join: features_sql.SPENDING_AND_ACTIVITY,
    streams.stream_transaction_cleaning: streams_sql.CLEANED_TRANSACTIONS,
    streams.stream_amount_stats: streams_sql.RUNNING_AMOUNT_STATISTICS,
    streams.stream_category_features: streams_sql.USED_CATEGORY_CELLS,
    streams.stream_daily_activity: streams_sql.DAILY_COUNTS,
    streams.stream_log_set_overlap: streams_sql.IP_OVERLAP,
}

# Queries that use a different code path for hot users or for tables that are too large to broadcast.
DUAL_PATH_QUERIES = {
    preparation.prepare_tables: preparation_sql.USER_ACCOUNTING,
    preparation.prepare_population: preparation_sql.ENCODED_POPULATION,
    preparation.prepare_transactions: preparation_sql.ORDERED_TRANSACTIONS,
    preparation.prepare_operations: preparation_sql.ORDERED_OPERATIONS,
    preparation.input_validation: preparation_sql.BROKEN_RULE_COUNTS,
    profiles.label_encode: profiles_sql.NOMINAL_DICTIONARIES,
    profiles.auto_encode: profiles_sql.FREE_TEXT_CODES,
    profiles.frequency_encode: profiles_sql.GROUP_SIZES,
    profiles.product_features: profiles_sql.PROFILE_PRODUCTS,
    profiles.category_cross: profiles_sql.CROSS_KEYS,
    profiles.target_encode_oof: profiles_sql.OUT_OF_FOLD_RISK_RATES,
    profiles.target_encode_apply: profiles_sql.NEW_USER_RISK_RATES,
    profiles.target_mean_lookup: profiles_sql.SEGMENT_RISK_RATES,
    transactions.amount_stats: transactions_sql.AMOUNT_STATISTICS,
    transactions.amount_after_day: transactions_sql.AMOUNTS_AFTER_DAYS,
    transactions.amount_after_hour: transactions_sql.AMOUNTS_AFTER_HOURS,
    transactions.amount_by_weekday: transactions_sql.AMOUNTS_BY_WEEKDAY,
    transactions.distinct_counts: transactions_sql.DISTINCT_COUNTS,
    transactions.amount_pivot: transactions_sql.AMOUNTS_BY_CATEGORY,
    transactions.last_time_pivot: transactions_sql.LAST_TIMES_BY_CATEGORY,
    transactions.pivot_new_users: transactions_sql.NEW_USER_AMOUNTS_BY_CATEGORY,
    operations.event_sequence: operations_sql.OPERATION_SEQUENCES,
    operations.token_counts: operations_sql.TOKEN_COUNTS,
    operations.tfidf_weights: operations_sql.TFIDF_WEIGHTS,
    features.activity_ratios: features_sql.ACTIVITY_QUOTIENTS,
    features.feature_history: features_sql.FEATURES_BY_DAY,
    features.unseen_value_report: features_sql.UNSEEN_VALUES,
    features.fold_auc: features_sql.PROFILE_COLUMN_AUCS,
    features.auc_summary: features_sql.DISTINCT_COUNT_AUC_SUMMARY,
    streams.stream_target_encode: profiles_sql.NEW_USER_RISK_RATES,
}

EXPECTED_SQL = SINGLE_PATH_QUERIES | DUAL_PATH_QUERIES


def name(query):
    return query.__name__


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), {table: [] for table in SCHEMAS}
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name)
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_sql(EXPECTED_SQL[query], sample_dir))


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name)
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    expected = run_sql(EXPECTED_SQL[query], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", DUAL_PATH_QUERIES, ids=name)
def test_matches_sql_on_large_data_code_path(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(EXPECTED_SQL[query], awkward_dir)
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(EXPECTED_SQL[query], empty_dir))
