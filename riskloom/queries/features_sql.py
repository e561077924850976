"""DuckDB reference SQL for :mod:`riskloom.queries.features`, excluding results with embeddings or estimates."""

from collections.abc import Sequence

from riskloom.queries.shared_sql import (
    CLEANED_INPUTS,
    fold_assignment_sql,
    expand_template,
    safe_divide_sql,
)
from riskloom.queries.transactions_sql import DISTINCT_COLUMNS, DISTINCT_COUNTS
from riskloom.schema import (
    CATEGORY_COLUMNS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    OPERATION_COLUMNS,
)

_USER_ACTIVITY = f"""{CLEANED_INPUTS},
user_activity AS (
    FROM population
    LEFT JOIN (
        SELECT user_id, coalesce(sum(amount), 0)::BIGINT AS total, count(amount) AS n,
            stddev_samp(amount) AS deviation, count(DISTINCT days_diff) AS active_days
        FROM transactions GROUP BY user_id
    ) USING (user_id)
    LEFT JOIN (
        SELECT user_id, coalesce(sum(amount), 0)::BIGINT AS recent_total, count(amount) AS recent_n
        FROM transactions WHERE days_diff > 15 GROUP BY user_id
    ) USING (user_id)
    LEFT JOIN (SELECT user_id, count(op_type) AS op_count FROM operations GROUP BY user_id) USING (user_id)
)"""

SPENDING_AND_ACTIVITY = f"""{_USER_ACTIVITY}
SELECT user_id, label, total AS user_amount_sum, n AS user_amount_cnt, deviation AS user_amount_std,
    recent_total AS user_amount_sum_15d, recent_n AS user_amount_cnt_15d, op_count
FROM user_activity"""

ACTIVITY_QUOTIENTS = f"""{_USER_ACTIVITY}
SELECT user_id,
    {safe_divide_sql("total", "active_days")} AS user_amount_per_days,
    {safe_divide_sql("total", "n")} AS user_amount_per_cnt,
    {safe_divide_sql("oper1_cnt", "n")} AS oper1_user_amount_cnt,
    {safe_divide_sql("oper2_cnt", "n")} AS oper2_user_amount_cnt,
    {safe_divide_sql("op_count", "n")} AS ctr,
    {safe_divide_sql("n", "acc_count")} AS user_amount_cnt_acc_count
FROM user_activity"""


def _fold_aucs_sql(features_table: str, score_columns: Sequence[str]) -> str:
    """Build SQL for the AUC per score and fold, using the rank-sum formula with mid-ranks for ties."""
    auc_template = """
    SELECT '@' AS score_name, fold, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS fold) LEFT JOIN (
        SELECT fold, label, rank() OVER (PARTITION BY fold ORDER BY @)
            + (count(*) OVER (PARTITION BY fold, @) - 1) / 2 AS mid_rank
        FROM scored WHERE NOT isnan(@::DOUBLE)
    ) USING (fold) GROUP BY fold"""
    folds_sql = f"(SELECT *, {fold_assignment_sql(2020)} AS fold FROM train_label)"
    scored_sql = f"FROM {folds_sql} JOIN {features_table} USING (user_id)"
    return f"WITH scored AS ({scored_sql}) {expand_template(auc_template, score_columns, ' UNION ALL ')}"


PROFILE_COLUMN_AUCS = _fold_aucs_sql("train_base", NUMERIC_COLUMNS)

DISTINCT_COUNT_AUC_SUMMARY = f"""
SELECT score_name, count(auc)::INT AS folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc
FROM ({_fold_aucs_sql(f"({DISTINCT_COUNTS})", [f"user_trans_{column}_nuniq" for column in DISTINCT_COLUMNS])})
GROUP BY score_name"""

_COUNTED_COLUMNS = ("days_diff", *CATEGORY_COLUMNS, "ip", "ip_3")

FEATURES_BY_DAY = f"""{CLEANED_INPUTS},
active_days AS (
    SELECT user_id, days_diff AS day FROM transactions UNION SELECT user_id, days_diff FROM operations
),
paid_so_far AS (
    SELECT *, amount - avg(amount) OVER (PARTITION BY user_id, day) AS gap
    FROM active_days JOIN filled_transactions USING (user_id) WHERE days_diff <= day
),
spending AS (
    SELECT user_id, day, min(amount) AS user_amount_min, max(amount) AS user_amount_max,
        avg(amount) AS user_amount_mean, stddev_samp(amount) AS user_amount_std,
        median(amount::DOUBLE) AS user_amount_median,
        CASE WHEN count(amount) < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0
            ELSE sqrt(count(amount) * (count(amount) - 1)) / (count(amount) - 2) * avg(gap ** 3) / avg(gap ** 2) ** 1.5
        END AS user_amount_skew,
        var_samp(amount) AS user_amount_var, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS user_amount_sum,
        count(amount) AS user_amount_cnt, {expand_template("count(DISTINCT @) AS user_trans_@_nuniq", _COUNTED_COLUMNS)},
        count(*) - count(ip) AS user_trans_ip_null_cnt, 1 - count(ip) / count(*) AS user_trans_ip_null_ratio,
        max(elapsed_seconds) AS user_max_time
    FROM paid_so_far GROUP BY user_id, day
),
activity AS (
    SELECT user_id, day, sum(ops)::BIGINT AS op_count, max(ops) AS click_day_max, avg(ops) AS click_day_count
    FROM active_days JOIN (SELECT user_id, days_diff, count(op_type) AS ops FROM operations GROUP BY ALL)
    USING (user_id) WHERE days_diff <= day GROUP BY user_id, day
)
SELECT user_id, day AS days_diff, * EXCLUDE (user_id, day) FROM spending FULL JOIN activity USING (user_id, day)"""


def _value_occurrences_sql(profiles_table: str, split: str) -> str:
    def unpivot_sql(
        source: str, value_expr: str, table: str, columns: tuple[str, ...]
    ) -> str:
        template = f"SELECT '{source}' AS source, '@' AS column_name, user_id, {value_expr} AS value FROM {table}"
        return expand_template(template, columns, " UNION ALL ")

    tokens_expr = r"unnest(list_append(regexp_extract_all(lower(coalesce(@, 'nan')), '[\pL\pN_]{2,}'), NULL))"
    return " UNION ALL ".join(
        [
            unpivot_sql(
                "profile", r"coalesce(@, '\N')", profiles_table, NOMINAL_COLUMNS
            ),
            unpivot_sql(
                "profile",
                "coalesce(@, '-1')",
                profiles_table,
                ("signup_channel", "device_model"),
            ),
            unpivot_sql(
                "category", "coalesce(@, '-999')", f"{split}_trans", CATEGORY_COLUMNS
            ),
            unpivot_sql("token", tokens_expr, f"{split}_op", OPERATION_COLUMNS),
        ]
    )


UNSEEN_VALUES = f"""
WITH fitted AS (
    SELECT DISTINCT column_name, value, true AS known
    FROM ({_value_occurrences_sql("train_label LEFT JOIN train_base USING (user_id)", "train")})
),
batch AS (
    SELECT *, value IS NOT NULL AND known IS NULL AS unseen
    FROM ({_value_occurrences_sql("test_base", "test")}) LEFT JOIN fitted USING (column_name, value)
),
shares AS (
    SELECT column_name, count(*) FILTER (unseen) / count(value) AS unseen_share,
        count(DISTINCT user_id) FILTER (unseen) / count(DISTINCT user_id) AS unseen_user_share
    FROM batch GROUP BY column_name
)
SELECT source, column_name, value, unseen, count(*) AS occurrences, count(DISTINCT user_id) AS users,
    unseen_share, unseen_user_share
FROM batch JOIN shares USING (column_name) WHERE value IS NOT NULL GROUP BY ALL"""
