"""DuckDB SQL for the final output of :mod:`riskloom.queries.streams`, after all input has been processed."""

from riskloom.queries.operations_sql import ADDRESS_OVERLAP
from riskloom.queries.shared_sql import CLEANED_INPUTS
from riskloom.queries.transactions_sql import AMOUNT_CELLS, TIME_CELL

CLEANED_TRANSACTIONS = f"{CLEANED_INPUTS} SELECT * FROM filled_transactions"

RUNNING_AMOUNT_STATISTICS = f"""{CLEANED_INPUTS}
SELECT user_id, count(amount) AS user_amount_cnt, coalesce(sum(amount), 0)::BIGINT AS user_amount_sum,
    min(amount) AS user_amount_min, max(amount) AS user_amount_max, avg(amount) AS user_amount_mean,
    stddev_samp(amount) AS user_amount_std, count(*) - count(ip) AS user_trans_ip_null_cnt,
    max(elapsed_seconds) AS user_max_time
FROM transactions GROUP BY user_id"""

USED_CATEGORY_CELLS = f"""{CLEANED_INPUTS}
SELECT user_id, column_name, category, {AMOUNT_CELLS}, {TIME_CELL} FROM category_uses GROUP BY ALL"""

DAILY_COUNTS = f"""{CLEANED_INPUTS}
SELECT user_id, days_diff, count(op_type) AS day_ops, max(day_ops) OVER (PARTITION BY user_id) AS click_day_max,
    count(*) OVER (PARTITION BY user_id) AS active_days
FROM operations WHERE days_diff IS NOT NULL GROUP BY user_id, days_diff"""

IP_OVERLAP = (
    f"SELECT * EXCLUDE (column_name) FROM ({ADDRESS_OVERLAP}) WHERE column_name = 'ip'"
)
