"""DuckDB reference SQL for :mod:`riskloom.queries.operations`, excluding embeddings, which it cannot express."""

from riskloom.queries.shared_sql import CLEANED_INPUTS, expand_template

DAILY_ACTIVITY = f"""{CLEANED_INPUTS},
days AS (SELECT user_id, days_diff, count(op_type) AS n FROM operations WHERE days_diff IS NOT NULL GROUP BY ALL)
SELECT user_id, op_count, busiest AS click_day_max, op_count / active AS click_day_count
FROM (SELECT user_id, count(op_type) AS op_count FROM operations GROUP BY ALL)
LEFT JOIN (SELECT user_id, max(n) AS busiest, count(*) AS active FROM days GROUP BY ALL) USING (user_id)"""

_SET_SIZES = """
SELECT user_id, '@' AS column_name, len(list_intersect(o, t)) AS intersection_size,
    len(list_distinct(o || t)) AS union_size,
    len([v FOR v IN o IF NOT list_contains(t, v)]) AS op_only_size,
    len([v FOR v IN t IF NOT list_contains(o, v)]) AS trans_only_size,
    op_only_size + trans_only_size AS symmetric_size
FROM (
    SELECT user_id, coalesce(o, []) AS o, coalesce(t, []) AS t
    FROM (SELECT user_id, list_distinct(list(@)) AS o FROM operations GROUP BY user_id)
    FULL JOIN (SELECT user_id, list_distinct(list(@)) AS t FROM transactions GROUP BY user_id) USING (user_id)
)"""

ADDRESS_OVERLAP = CLEANED_INPUTS + expand_template(
    _SET_SIZES, ("ip", "ip_3"), " UNION ALL "
)

_OPERATION_TEXTS = rf"""{CLEANED_INPUTS},
texts AS (
    SELECT user_id, elapsed_seconds, unnest(['op_type', 'op_mode']) AS column_name,
        coalesce(unnest([op_type, op_mode]), 'nan') AS text
    FROM operations
),
token_counts AS (
    SELECT user_id, column_name, token, count(*) AS token_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\pL\pN_][\pL\pN_]+')) AS token FROM texts)
    GROUP BY ALL
)"""

OPERATION_SEQUENCES = f"""{_OPERATION_TEXTS}
SELECT user_id, column_name, count(*) AS event_count,
    string_agg(text, ',' ORDER BY elapsed_seconds NULLS LAST, text) AS sequence_text
FROM texts GROUP BY ALL"""

TOKEN_COUNTS = f"{_OPERATION_TEXTS} SELECT * FROM token_counts"

TFIDF_WEIGHTS = f"""{_OPERATION_TEXTS},
weighted AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, token) AS doc_freq,
        ln((1 + (SELECT count(DISTINCT user_id) FROM operations)) / (1 + doc_freq)) + 1 AS idf
    FROM token_counts
)
SELECT user_id, column_name, token, doc_freq, idf,
    token_count * idf / sqrt(sum((token_count * idf) ** 2) OVER (PARTITION BY user_id, column_name)) AS weight
FROM weighted"""
