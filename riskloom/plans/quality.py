"""Run data quality checks on the input tables before starting a pipeline run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.quoting import identifier, literal
from riskloom.functions.times import is_valid_time
from riskloom.operators.logs import count_duplicates
from riskloom.operators.profiles import decode_ordinal_sql
from riskloom.operators.reshape import aggregate, melt, union_by_name
from riskloom.operators.skew import split_hot_users
from riskloom.runtime.measured import SizedTable
from riskloom.runtime.parallel import map_in_parallel
from riskloom.runtime.storage import write_table
from riskloom.runtime.workspace import scratch_scope
from riskloom.schema import AMOUNT, ORDINAL_COLUMNS, RUN_TABLES, TIME, USER
from riskloom.sources.tables import Inputs

# The reference table for each table's user IDs; ``is_listed`` is null for users with no match.
_REFERENCE_TABLES = {
    "train_label": "train_base",
    "train_base": "train_label",
    "test_base": "train_label",
    "train_op": "train_label",
    "test_op": "test_base",
    "train_trans": "train_label",
    "test_trans": "test_base",
}


def _violation_count_sql(condition: str) -> str:
    return f"if({condition}, copies, 0)"


# SQL expressions, keyed by table and rule, that count how many of a row's ``copies`` violate the rule.
_UNMATCHED_USER = _violation_count_sql("is_listed IS NULL")
_BAD_ORDINAL = _violation_count_sql(
    " OR ".join(f"{decode_ordinal_sql(column)} IS NULL" for column in ORDINAL_COLUMNS)
)
_LOG_RULES = {
    "unreadable_time": _violation_count_sql(f"NOT {is_valid_time(TIME)}"),
    "repeated_row": "copies - 1",
    "unknown_user": _UNMATCHED_USER,
}
_OPERATION_RULES = _LOG_RULES | {
    "null_op_type": _violation_count_sql("op_type IS NULL")
}
_TRANSACTION_RULES = _LOG_RULES | {
    "null_amount": _violation_count_sql(f"{AMOUNT} IS NULL")
}
RULES: Mapping[str, Mapping[str, str]] = {
    "train_label": {"no_profile": _UNMATCHED_USER},
    "train_base": {"no_label": _UNMATCHED_USER, "bad_ordinal": _BAD_ORDINAL},
    "test_base": {
        "also_labelled": _violation_count_sql("is_listed"),
        "bad_ordinal": _BAD_ORDINAL,
    },
    "train_op": _OPERATION_RULES,
    "test_op": _OPERATION_RULES,
    "train_trans": _TRANSACTION_RULES,
    "test_trans": _TRANSACTION_RULES,
}


def validate(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the ``offending_rows`` table and return checked and invalid row counts per table and rule.

    Each invalid record is stored as JSON with its table, rule and ``bad_rows``, the number of rows it represents.
    """
    inputs = Inputs(spark, input_dir)
    inputs.tables(*RUN_TABLES)
    with scratch_scope(spark):
        per_table_dfs = map_in_parallel(
            spark, lambda table_name: _find_violations(inputs, table_name), RULES
        )
        violations_df = write_table(
            union_by_name(per_table_dfs), output_dir, "offending_rows"
        )

    def count_checked_rows(table_name: str) -> DataFrame:
        rules_expr = (
            f"explode(array({', '.join(map(literal, RULES[table_name]))})) AS rule"
        )
        row_count_df = inputs.table(table_name).selectExpr("count(1) AS checked_rows")
        return row_count_df.selectExpr(
            f"{literal(table_name)} AS table_name", rules_expr, "checked_rows"
        )

    return aggregate(
        union_by_name(
            [
                *map(count_checked_rows, RULES),
                violations_df.select("table_name", "rule", "bad_rows"),
            ]
        ),
        ["table_name", "rule"],
        {"checked_rows": "sum(checked_rows)", "bad_rows": "coalesce(sum(bad_rows), 0)"},
    )


def _find_violations(inputs: Inputs, table_name: str) -> DataFrame:
    df = inputs.table(table_name)
    reference_df = inputs.table(_REFERENCE_TABLES[table_name]).selectExpr(
        USER, "true AS is_listed"
    )
    if "repeated_row" in RULES[table_name]:
        annotated_df = _annotate_log(df, reference_df)
    else:
        annotated_df = df.selectExpr("*", "1L AS copies").join(
            reference_df, USER, "left"
        )
    columns = [identifier(column) for column in df.columns]
    violations_df = melt(
        annotated_df, columns, RULES[table_name], "rule", "bad_rows"
    ).filter("bad_rows > 0")
    record_expr = f"to_json(struct({', '.join(columns)})) AS record"
    return violations_df.selectExpr(
        f"{literal(table_name)} AS table_name", "rule", USER, "bad_rows", record_expr
    )


def _annotate_log(log_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Count duplicates and join the reference table in one shuffle; hot keys are joined separately to avoid skew."""
    regular_df, hot_df = split_hot_users(log_df)
    annotated_df = count_duplicates(regular_df.repartition(USER)).join(
        reference_df, USER, "left"
    )
    if hot_df is None:
        return annotated_df
    hot_reference_df = reference_df.join(
        hot_df.select(USER).distinct(), USER, "left_semi"
    )
    lookup_df = SizedTable.materialize(hot_reference_df, "listed_hot_users").join_side()
    return annotated_df.unionByName(
        count_duplicates(hot_df).join(lookup_df, USER, "left")
    )


def user_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``users`` grouped by the combination of tables they appear in."""
    membership_df = union_by_name(
        df.selectExpr(USER, f"{1 << bit} AS mask")
        for bit, df in enumerate(tables.values())
    )
    bitmasks_df = aggregate(membership_df, [USER], {"mask": "bit_or(mask)"})
    flag_exprs = [
        f"bit_get(mask, {bit}) = 1 AS in_{name}" for bit, name in enumerate(tables)
    ]
    return aggregate(bitmasks_df, ["mask"], {"users": "count(1)"}).selectExpr(
        *flag_exprs, "users"
    )
