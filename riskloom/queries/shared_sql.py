"""DuckDB SQL for the cleaned inputs that the other ``*_sql`` modules build on."""

from collections.abc import Iterable

from riskloom.schema import CATEGORY_COLUMNS, NOMINAL_COLUMNS, ORDINAL_COLUMNS


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(value)) for value in values)


def band_number_sql(column: str) -> str:
    """Return SQL that decodes an ordinal column to its integer band."""
    has_missing_band = column in ("level", "balance_avg", "balance1_avg")
    missing_clause = (
        rf"WHEN {column} IS NULL OR {column} = '\N' THEN -1" if has_missing_band else ""
    )
    return f"""CASE
        WHEN regexp_full_match({column}, '(level|category) ([0-9]|[1-4][0-9])')
            THEN split_part({column}, ' ', 2)::INT
        WHEN regexp_full_match({column}, '-?[0-9]{{1,9}}') THEN {column}::INT
        {missing_clause} END"""


def fold_assignment_sql(seed: int) -> str:
    """Return SQL that assigns a labelled user to a stratified fold."""
    row_number_sql = (
        f"row_number() OVER (PARTITION BY label ORDER BY md5('{seed}:' || user_id))"
    )
    return f"(({row_number_sql} - 1) % 5 + 1)::INT"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for floating-point division that yields null for a non-finite operand or a zero denominator."""
    is_defined = f"isfinite({numerator}::DOUBLE) AND isfinite({denominator}::DOUBLE) AND {denominator} <> 0"
    return f"CASE WHEN {is_defined} THEN {numerator} / {denominator} END"


TIME_PATTERN = (
    r"^([0-9]{1,4}) [^ ]+ ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.[0-9]+)?$"
)

_D, _H, _M, _S = (
    f"try_cast(regexp_extract(tm_diff, '{TIME_PATTERN}', {i}) AS INT)"
    for i in (1, 2, 3, 4)
)
_TIME_EXPRESSIONS = f"""{_D} AS days_diff, {_H} AS hour, {_D} % 7 AS week,
    (86400 * {_D} + 3600 * {_H} + 60 * {_M} + {_S})::BIGINT AS elapsed_seconds"""

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'
_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')"
_CODES = expand_template(
    r"(dense_rank() OVER (ORDER BY coalesce(@, '\N')) - 1)::INT AS @", NOMINAL_COLUMNS
)
_BANDS = ", ".join(
    f"{band_number_sql(column)} AS {column}" for column in ORDINAL_COLUMNS
)

CLEANED_INPUTS = f"""
WITH population AS (
    SELECT * FROM train_label LEFT JOIN train_base USING (user_id)
    UNION ALL BY NAME
    SELECT * FROM test_base ANTI JOIN train_label USING (user_id)
),
encoded_population AS (
    SELECT * REPLACE (
        {_CODES}, {_BANDS}, CASE WHEN isfinite(login_cnt_avg) THEN login_cnt_avg END AS login_cnt_avg
    ) FROM population
),
operations AS (SELECT *, {_TIME_EXPRESSIONS} FROM (FROM train_op UNION ALL FROM test_op)),
transactions AS (
    SELECT *, {_TIME_EXPRESSIONS} FROM (
        SELECT DISTINCT 'train' AS source, * FROM train_trans UNION ALL SELECT 'test', * FROM test_trans
    )
),
filled_transactions AS (
    SELECT * REPLACE ({expand_template("coalesce(@, '-999') AS @", CATEGORY_COLUMNS)}) FROM transactions
),
category_uses AS (
    UNPIVOT filled_transactions ON {expand_template("@", CATEGORY_COLUMNS)} INTO NAME column_name VALUE category
)"""

VALIDATED_LINES = f"""
split_lines AS (
    SELECT file_name, line_no, count(*) AS copies,
        regexp_full_match(line, '({_CSV_FIELD},){{10}}{_CSV_FIELD}') AS is_well_formed,
        regexp_extract_all(line || ',', '{_CSV_FIELD},', 1) AS quoted,
        [CASE WHEN q LIKE '"%' THEN replace(q[2:-2], '""', '"') ELSE q END FOR q IN quoted] AS texts,
        [CASE WHEN t NOT IN {_NULL_MARKERS} THEN t END FOR t IN texts] AS f
    FROM trans_lines GROUP BY file_name, line_no, line
),
judged_lines AS (
    SELECT *, {_TIME_EXPRESSIONS} FROM (
        SELECT file_name, line_no, f[1] AS user_id, try_cast(f[2] AS BIGINT) AS amount, f[3] AS platform,
            f[4] AS tunnel_in, f[5] AS tunnel_out, f[6] AS type1, f[7] AS type2, f[8] AS ip, f[9] AS ip_3,
            f[10] AS remark, f[11] AS tm_diff, copies,
            CASE WHEN line_no = 1 THEN 'header'
                WHEN NOT is_well_formed THEN 'shape'
                WHEN f[1] IS NULL THEN 'user'
                WHEN NOT regexp_full_match(coalesce(f[2], '0'), '-?[0-9]{{1,18}}') THEN 'amount'
                WHEN NOT regexp_matches(coalesce(f[11], ''), '{TIME_PATTERN}') THEN 'time'
                ELSE 'accepted' END AS status
        FROM split_lines
    )
)"""
