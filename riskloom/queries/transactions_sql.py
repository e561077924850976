"""DuckDB SQL equivalents of the queries in :mod:`riskloom.queries.transactions`."""

from collections.abc import Sequence

from riskloom.queries.shared_sql import CLEANED_INPUTS, expand_template
from riskloom.schema import CATEGORY_COLUMNS

AMOUNT_STATISTICS = f"""{CLEANED_INPUTS},
centred AS (SELECT *, amount - avg(amount) OVER (PARTITION BY user_id) AS gap FROM transactions)
SELECT user_id, min(amount) AS user_amount_min, max(amount) AS user_amount_max,
    avg(amount) AS user_amount_mean, stddev_samp(amount) AS user_amount_std,
    median(amount::DOUBLE) AS user_amount_median,
    CASE WHEN count(amount) < 3 THEN NULL
        WHEN min(amount) = max(amount) THEN 0
        ELSE sqrt(count(amount) * (count(amount) - 1)) / (count(amount) - 2)
            * avg(gap ** 3) / avg(gap ** 2) ** 1.5
    END AS user_amount_skew,
    var_samp(amount) AS user_amount_var, coalesce(sum(amount), 0)::BIGINT AS user_amount_sum,
    count(amount) AS user_amount_cnt
FROM centred GROUP BY user_id"""


def _slice_statistics_sql(condition: str, unit: str, cutoffs: Sequence[int]) -> str:
    join_template = f"""
    LEFT JOIN (
        SELECT user_id, avg(amount) AS user_amount_mean_@{unit},
            stddev_samp(amount) AS user_amount_std_@{unit},
            max(amount) AS user_amount_max_@{unit}, min(amount) AS user_amount_min_@{unit},
            coalesce(sum(amount), 0)::BIGINT AS user_amount_sum_@{unit},
            median(amount::DOUBLE) AS user_amount_med_@{unit}, count(amount) AS user_amount_cnt_@{unit}
        FROM transactions WHERE {condition} GROUP BY user_id
    ) USING (user_id)"""
    distinct_users_sql = "(SELECT DISTINCT user_id FROM transactions)"
    return f"{CLEANED_INPUTS} SELECT * FROM {distinct_users_sql} {expand_template(join_template, cutoffs, '')}"


AMOUNTS_AFTER_DAYS = _slice_statistics_sql("days_diff > @", "d", (15, 10, 7))
AMOUNTS_AFTER_HOURS = _slice_statistics_sql("hour > @", "h", (0, 6, 10, 12, 18, 24))
AMOUNTS_BY_WEEKDAY = _slice_statistics_sql("week = @", "w", range(7))

VALUE_COUNTS = f"""{CLEANED_INPUTS}
SELECT user_id, {expand_template("count(@) AS user_@_count", ("amount", *CATEGORY_COLUMNS, "ip", "ip_3"))}
FROM transactions GROUP BY user_id"""

MISSING_ADDRESSES = f"""{CLEANED_INPUTS}
SELECT user_id, count(*) - count(ip) AS user_trans_ip_null_cnt,
    avg((ip IS NULL)::INT) AS user_trans_ip_null_ratio
FROM transactions GROUP BY user_id"""

DISTINCT_COLUMNS = ("days_diff", *CATEGORY_COLUMNS, "ip", "ip_3")

DISTINCT_COUNTS = f"""{CLEANED_INPUTS}
SELECT user_id, {expand_template("count(DISTINCT @) AS user_trans_@_nuniq", DISTINCT_COLUMNS)}
FROM filled_transactions GROUP BY user_id"""

FIRST_DAY_OF_WATCHED_TYPE = f"""{CLEANED_INPUTS}
SELECT user_id, min(days_diff) FILTER (type1 = '45a1168437c708ff') AS user_type1_45a1168437c708ff_min_day
FROM transactions GROUP BY user_id"""

LAST_TIMES = f"""{CLEANED_INPUTS}
SELECT user_id, max(elapsed_seconds) AS user_max_time FROM transactions GROUP BY user_id"""

AMOUNT_CELLS = """count(amount) AS amount_count, coalesce(sum(amount), 0)::BIGINT AS amount_sum,
    coalesce(max(amount), 0) AS amount_max, coalesce(min(amount), 0) AS amount_min"""
TIME_CELL = "coalesce(max(elapsed_seconds), 0) AS timestamp_max"


def _pivot_sql(
    aggregates_sql: str, fitted_on: str = "true", applied_to: str = "true"
) -> str:
    categories_sql = "list(DISTINCT {'column_name': column_name, 'category': category})"
    return f"""
    SELECT user_id, column_name, category, {aggregates_sql}
    FROM (
        SELECT user_id, unnest((SELECT {categories_sql} FROM category_uses WHERE {fitted_on}), recursive := true)
        FROM (SELECT DISTINCT user_id FROM transactions WHERE {applied_to})
    ) LEFT JOIN (FROM category_uses WHERE {applied_to}) USING (user_id, column_name, category)
    GROUP BY user_id, column_name, category"""


AMOUNTS_BY_CATEGORY = CLEANED_INPUTS + _pivot_sql(AMOUNT_CELLS)

LAST_TIMES_BY_CATEGORY = CLEANED_INPUTS + _pivot_sql(
    TIME_CELL, fitted_on="column_name IN ('type1', 'type2')"
)

NEW_USER_AMOUNTS_BY_CATEGORY = f"""{CLEANED_INPUTS},
unseen AS (
    SELECT user_id, column_name, count(*) AS unseen_rows
    FROM category_uses ANTI JOIN (FROM category_uses WHERE source = 'train') USING (column_name, category)
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(unseen_rows, 0) AS unseen_rows)
FROM ({_pivot_sql(AMOUNT_CELLS, fitted_on="source = 'train'", applied_to="source = 'test'")})
LEFT JOIN unseen USING (user_id, column_name)"""
