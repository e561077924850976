"""Queries that clean, validate and ingest the input data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.logs import count_duplicates
from riskloom.plans import cohort, deliveries, preparation, quality
from riskloom.runtime.workspace import create_unique_folder
from riskloom.schema import RUN_TABLES
from riskloom.sources.tables import Inputs


def prepare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded population and both logs with time columns, and return a per-user reconciliation."""
    return preparation.prepare(
        spark, data_dir, create_unique_folder(spark, "prepared")
    ).account_for_users()


def prepare_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and test users, and encode nominal and ordinal strings as integers."""
    return preparation.encode_population(
        cohort.load_population(Inputs(spark, data_dir))
    )


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both transaction logs, deduplicating train rows, and add time columns and per-user sequence numbers."""
    return preparation.order_transactions(
        cohort.load_transaction_log(Inputs(spark, data_dir))
    )


def prepare_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both operation logs, and add time columns and per-user sequence numbers in time order."""
    return preparation.order_operations(
        cohort.load_operation_log(Inputs(spark, data_dir))
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate train transactions and count the occurrences of each distinct row."""
    return count_duplicates(Inputs(spark, data_dir).table("train_trans"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles and transactions with sentinels for missing categories, and return value counts."""
    return preparation.fill_missing_values(
        spark, data_dir, create_unique_folder(spark, "filled")
    )


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per table and rule, and write out the invalid rows."""
    return quality.validate(spark, data_dir, create_unique_folder(spark, "validation"))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users grouped by the combination of the seven input tables they appear in."""
    tables = Inputs(spark, data_dir).tables(*RUN_TABLES)
    return quality.user_coverage(dict(zip(RUN_TABLES, tables, strict=True)))


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV lines into a persisted, typed table; invalid lines go to a quarantine table."""
    lines_df = Inputs(spark, data_dir).table("trans_lines")
    return deliveries.ingest(
        lines_df, create_unique_folder(spark, "ingested")
    ).transactions


def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts per input file: received, redelivered, accepted and rejected by reason."""
    return deliveries.audit(Inputs(spark, data_dir).table("trans_lines"))


def incremental_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the per-user spending store from the logs, then upsert aggregates from the incoming files."""
    inputs = Inputs(spark, data_dir)
    *_, lines_df = inputs.tables("train_trans", "test_trans", "trans_lines")
    store = deliveries.SpendingStore(spark, create_unique_folder(spark, "spending"))
    store.initialize(cohort.load_transaction_log(inputs))
    store.merge(lines_df)
    return store.read()
