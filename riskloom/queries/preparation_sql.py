"""DuckDB reference SQL for :mod:`riskloom.queries.preparation`."""

from riskloom.queries.shared_sql import (
    CLEANED_INPUTS,
    VALIDATED_LINES,
    TIME_PATTERN,
    band_number_sql,
    expand_template,
)
from riskloom.recipe import FILLED_PROFILE_COLUMNS
from riskloom.schema import CATEGORY_COLUMNS, ORDINAL_COLUMNS, RUN_TABLES, TRANSACTIONS

USER_ACCOUNTING = f"""{CLEANED_INPUTS},
spans AS (
    SELECT user_id, count(*) FILTER (log = 'op') AS op_rows, count(*) FILTER (log = 'trans') AS trans_rows,
        min(elapsed_seconds) AS first_seconds, max(elapsed_seconds) AS last_seconds
    FROM (SELECT 'op' AS log, * FROM operations UNION ALL BY NAME SELECT 'trans' AS log, * FROM transactions)
    GROUP BY user_id
)
SELECT user_id, population.user_id IS NOT NULL AS in_population, label, coalesce(op_rows, 0) AS op_rows,
    coalesce(trans_rows, 0) AS trans_rows, first_seconds, last_seconds
FROM population FULL JOIN spans USING (user_id)"""

ENCODED_POPULATION = f"{CLEANED_INPUTS} SELECT * FROM encoded_population"

ORDERED_TRANSACTIONS = f"""{CLEANED_INPUTS}
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY elapsed_seconds NULLS LAST, tm_diff, {expand_template("@ NULLS LAST", TRANSACTIONS.names)}
    ) AS seq,
    * EXCLUDE (user_id, source)
FROM transactions"""

ORDERED_OPERATIONS = f"""{CLEANED_INPUTS}
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY {expand_template("@ NULLS LAST", ("elapsed_seconds", "tm_diff", "op_type", "op_mode", "ip", "ip_3"))}
    ) AS seq,
    * EXCLUDE (user_id, week)
FROM operations"""

TRANSACTION_COPIES = "SELECT *, count(*) AS copies FROM train_trans GROUP BY ALL"

_VALUE_COUNTS = """
SELECT '@' AS column_name, coalesce(@, '{sentinel}') AS value, count(*) AS row_count,
    count(*) - count(@) AS filled_count
FROM {table} GROUP BY ALL"""
_PROFILE_VALUES = _VALUE_COUNTS.format(sentinel=r"\N", table="population")
_CATEGORY_VALUES = _VALUE_COUNTS.format(sentinel="-999", table="transactions")

FILLED_VALUE_COUNTS = f"""{CLEANED_INPUTS}
{expand_template(_PROFILE_VALUES, FILLED_PROFILE_COLUMNS, " UNION ALL ")}
UNION ALL {expand_template(_CATEGORY_VALUES, CATEGORY_COLUMNS, " UNION ALL ")}"""


def _check_sql(table: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}', '{rule}', count(*), count(*) FILTER ({condition}) FROM {table}"


def _log_checks_sql(
    log_table: str, reference_table: str, required_column: str
) -> list[str]:
    duplicate_count_expr = (
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {log_table}))"
    )
    return [
        _check_sql(
            log_table,
            "unreadable_time",
            f"NOT regexp_matches(tm_diff, '{TIME_PATTERN}')",
        ),
        _check_sql(
            log_table,
            "unknown_user",
            f"user_id NOT IN (SELECT user_id FROM {reference_table})",
        ),
        _check_sql(log_table, f"null_{required_column}", f"{required_column} IS NULL"),
        f"SELECT '{log_table}', 'repeated_row', count(*), {duplicate_count_expr} FROM {log_table}",
    ]


_HAS_BAD_ORDINAL = " OR ".join(
    f"{band_number_sql(column)} IS NULL" for column in ORDINAL_COLUMNS
)
_CHECKS = [
    _check_sql(
        "train_label", "no_profile", "user_id NOT IN (SELECT user_id FROM train_base)"
    ),
    _check_sql(
        "train_base", "no_label", "user_id NOT IN (SELECT user_id FROM train_label)"
    ),
    _check_sql("train_base", "bad_ordinal", _HAS_BAD_ORDINAL),
    _check_sql(
        "test_base", "also_labelled", "user_id IN (SELECT user_id FROM train_label)"
    ),
    _check_sql("test_base", "bad_ordinal", _HAS_BAD_ORDINAL),
    *_log_checks_sql("train_op", "train_label", "op_type"),
    *_log_checks_sql("test_op", "test_base", "op_type"),
    *_log_checks_sql("train_trans", "train_label", "amount"),
    *_log_checks_sql("test_trans", "test_base", "amount"),
]

BROKEN_RULE_COUNTS = f"SELECT * FROM ({' UNION ALL '.join(_CHECKS)}) t(table_name, rule, checked_rows, bad_rows)"

USER_COVERAGE = f"""
SELECT *, count(*) AS users FROM (
    SELECT {expand_template("user_id IN (SELECT user_id FROM @) AS in_@", RUN_TABLES)}
    FROM ({expand_template("SELECT user_id FROM @", RUN_TABLES, " UNION ")})
) GROUP BY ALL"""

ACCEPTED_LINES = f"""WITH {VALIDATED_LINES}
SELECT file_name, line_no, {expand_template("@", TRANSACTIONS.names)} FROM judged_lines WHERE status = 'accepted'"""

FILE_AUDIT = f"""WITH {VALIDATED_LINES}
SELECT file_name, sum(copies)::BIGINT AS received_lines, sum(copies - 1)::BIGINT AS redelivered_lines,
    count(*) FILTER (status = 'accepted') AS accepted,
    {expand_template("count(*) FILTER (status = '@') AS bad_@", ("shape", "user", "amount", "time"))},
    coalesce(sum(amount) FILTER (status = 'accepted'), 0)::DECIMAL(38, 0) AS amount_sum
FROM judged_lines GROUP BY file_name"""

MERGED_SPENDING = f"""{CLEANED_INPUTS}, {VALIDATED_LINES}
SELECT user_id, count(amount) AS user_amount_cnt, coalesce(sum(amount), 0)::BIGINT AS user_amount_sum,
    min(amount) AS user_amount_min, max(amount) AS user_amount_max, avg(amount) AS user_amount_mean,
    max(elapsed_seconds) AS user_max_time,
    CASE WHEN count(source) = 0 THEN 'inserted' WHEN count(status) = 0 THEN 'unchanged' ELSE 'updated' END
        AS merge_action
FROM (FROM transactions UNION ALL BY NAME FROM judged_lines WHERE status = 'accepted')
GROUP BY user_id"""
