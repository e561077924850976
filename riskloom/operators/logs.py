"""Clean the operation and transaction logs: union, deduplicate, fill nulls, parse times and order rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import recipe
from riskloom.functions import times
from riskloom.functions.categories import fill_null
from riskloom.functions.quoting import identifier
from riskloom.operators.ranking import (
    add_row_numbers_large_groups,
    add_row_numbers_small_groups,
)
from riskloom.operators.reshape import union_by_name, with_expressions
from riskloom.operators.skew import Job, apply_per_user
from riskloom.schema import AMOUNT, CATEGORY_COLUMNS, TIME, TRAIN, USER

SOURCE = "source"
DAY = "days_diff"
HOUR = "hour"
WEEKDAY = "week"
SECONDS = "elapsed_seconds"

DAYS_PER_WEEK = 7


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs, tagging each row with its log's name in ``source``."""
    return union_by_name(
        log.withColumn(SOURCE, F.lit(name)) for name, log in logs.items()
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*map(identifier, df.columns)).agg(F.expr("count(1) AS copies"))


def deduplicate_sources(
    log: DataFrame, sources: Collection[str] = (TRAIN,)
) -> DataFrame:
    """Drop exact duplicate rows from the given sources, leaving other sources unchanged."""
    should_deduplicate = F.col(SOURCE).isin(*sources)
    return (
        log.filter(should_deduplicate)
        .distinct()
        .unionByName(log.filter(~should_deduplicate))
    )


def fill_categories(transactions: DataFrame) -> DataFrame:
    """Fill null categories with a sentinel so they are counted and pivoted like any other category."""
    return with_expressions(
        transactions,
        {c: fill_null(c, recipe.MISSING_CATEGORY) for c in CATEGORY_COLUMNS},
    )


def with_times(log: DataFrame) -> DataFrame:
    """Add columns for the day, hour, day of a seven-day cycle and elapsed seconds.

    Rows with an unparseable time are kept, with nulls in all four columns. Each step is a separate projection, so
    the time string is matched once per row and unused columns are pruned.
    """
    validated = with_expressions(log, {"_readable": times.is_valid_time(TIME)})
    parse_exprs = {DAY: times.parse_day(TIME), "_clock": times.parse_time_of_day(TIME)}
    parsed = with_expressions(
        validated,
        {name: f"if(_readable, {sql}, NULL)" for name, sql in parse_exprs.items()},
    )
    derived_exprs = {
        HOUR: times.hour("_clock"),
        WEEKDAY: f"{DAY} % {DAYS_PER_WEEK}",
        SECONDS: times.elapsed_seconds(DAY, "_clock"),
    }
    return with_expressions(parsed, derived_exprs).drop("_readable", "_clock")


def fill_and_time(transactions: DataFrame) -> DataFrame:
    """Fill null categories and add time columns. Sufficient for duplicate-insensitive features, such as a maximum."""
    return with_times(fill_categories(transactions))


def clean_transactions(stacked: DataFrame) -> DataFrame:
    """Clean transactions for feature computation. Rows are deduplicated before nulls are filled."""
    return fill_and_time(deduplicate_sources(stacked))


def clean_as_doubles(stacked: DataFrame) -> DataFrame:
    """Apply :func:`clean_transactions` and cast amounts to double so their sums cannot overflow.

    Intended for results that are doubles anyway.
    """
    return with_expressions(clean_transactions(stacked), {AMOUNT: f"double({AMOUNT})"})


def add_sequence_numbers(log: DataFrame, prepare: Job = with_times) -> DataFrame:
    """Apply ``prepare``, which must add the time columns, and number each user's rows chronologically as ``seq``.

    Ties are broken by the raw time string and then the other log columns, so the result is independent of input order.
    """
    order_by = [
        SECONDS,
        TIME,
        *(column for column in log.columns if column not in (USER, TIME, SOURCE)),
    ]
    numbered = apply_per_user(
        log,
        lambda df: add_row_numbers_small_groups(prepare(df), [USER], order_by, "seq"),
        lambda df: add_row_numbers_large_groups(prepare(df), [USER], order_by, "seq"),
    )
    return numbered.selectExpr(USER, "seq", f"* EXCEPT ({USER}, seq)")
