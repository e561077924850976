"""DuckDB SQL equivalents of the queries in :mod:`riskloom.queries.profiles`."""

from riskloom.queries.shared_sql import (
    CLEANED_INPUTS,
    band_number_sql,
    fold_assignment_sql,
    expand_template,
    safe_divide_sql,
)
from riskloom.recipe import CROSSES, PRODUCTS, PROFILE_RATIOS, TARGET_ENCODED_COLUMNS
from riskloom.schema import NOMINAL_COLUMNS, ORDINAL_COLUMNS

LABELLED_PROFILES = """
SELECT l.user_id, l.label, b.user_id IS NOT NULL AS has_profile, b.* EXCLUDE (user_id)
FROM train_label l LEFT JOIN train_base b ON l.user_id = b.user_id"""

DECODED_ORDINALS = f"""{CLEANED_INPUTS}
SELECT user_id, {expand_template("@", ORDINAL_COLUMNS)}, {expand_template("(@ IS NULL)::INT", ORDINAL_COLUMNS, " + ")} AS bad_values
FROM encoded_population"""

_NOMINAL_VALUES = expand_template(
    r"SELECT '@' AS column_name, coalesce(@, '\N') AS value FROM population",
    NOMINAL_COLUMNS,
    " UNION ALL ",
)

NOMINAL_DICTIONARIES = f"""{CLEANED_INPUTS}
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code,
    count(*) AS users
FROM ({_NOMINAL_VALUES}) GROUP BY column_name, value"""

FREE_TEXT_CODES = f"""{CLEANED_INPUTS}
SELECT user_id,
    (dense_rank() OVER (ORDER BY coalesce(signup_channel, '-1')) - 1)::INT AS signup_channel,
    (dense_rank() OVER (ORDER BY coalesce(device_model, '-1')) - 1)::INT AS device_model
FROM population"""

WATCHED_SEGMENT_USERS = """
SELECT user_id, coalesce(balance_avg, 'nan') || '_' || coalesce(service3, 'nan') AS segment
FROM test_base WHERE segment = 'level 21_category 1'"""

GROUP_SIZES = rf"""{CLEANED_INPUTS}
SELECT user_id, count(*) OVER (PARTITION BY coalesce(city, '\N')) AS city_count,
    count(*) OVER (PARTITION BY coalesce(province, '\N')) AS province_count
FROM population"""

PROFILE_PRODUCTS = CLEANED_INPUTS + " UNION ALL ".join(
    f"\nSELECT user_id, '{name}' AS feature, {left}::DOUBLE * {right} AS value FROM encoded_population"
    for name, (left, right) in PRODUCTS.items()
)

PROFILE_QUOTIENTS = f"""{CLEANED_INPUTS}
SELECT user_id, {", ".join(f"{safe_divide_sql(*operands)} AS {name}" for name, operands in PROFILE_RATIOS.items())}
FROM population"""

_CROSS_KEYS = ", ".join(
    f"{left} || '_' || coalesce({right}::VARCHAR, 'nan') AS {name}"
    for name, (left, right) in CROSSES.items()
)

CROSS_KEYS = f"{CLEANED_INPUTS} SELECT user_id, {_CROSS_KEYS} FROM encoded_population"

FOLD_ASSIGNMENTS = f"""
SELECT user_id, label, {fold_assignment_sql(44)} AS encoding_fold, {fold_assignment_sql(2020)} AS model_fold FROM train_label"""

_ATTRIBUTES = ", ".join(
    [
        expand_template(r"coalesce(@, '\N') AS @", ("province", "city", "verified")),
        *(
            f"{band_number_sql(column)} AS {column}"
            for column in ("level", "balance_avg")
        ),
        "age, agreement_total, acc_count",
    ]
)
_LABELLED_ATTRIBUTES = f"""
WITH labelled AS (
    SELECT user_id, label, {fold_assignment_sql(44)} AS fold, {_ATTRIBUTES}
    FROM train_label LEFT JOIN train_base USING (user_id)
)"""
_SAME_CATEGORY_CONDITIONS = {
    column: f"peer.{column} = me.{column}" for column in TARGET_ENCODED_COLUMNS
} | {
    name: expand_template("peer.@ IS NOT DISTINCT FROM me.@", pair, " AND ")
    for name, pair in CROSSES.items()
}


def _target_means_sql(peer_condition: str) -> str:
    return ", ".join(
        f"""coalesce(
            (SELECT avg(peer.label) FROM labelled peer WHERE {peer_condition} AND {category_condition}),
            (SELECT avg(label) FROM train_label)
        ) AS {name}_label_kfold_mean"""
        for name, category_condition in _SAME_CATEGORY_CONDITIONS.items()
    )


OUT_OF_FOLD_RISK_RATES = f"""{_LABELLED_ATTRIBUTES}
SELECT user_id, label, fold, {_target_means_sql("peer.fold <> me.fold")} FROM labelled me"""

NEW_USER_RISK_RATES = f"""{_LABELLED_ATTRIBUTES}
SELECT user_id, {_target_means_sql("true")} FROM (SELECT user_id, {_ATTRIBUTES} FROM test_base) me"""

SEGMENT_RISK_RATES = f"""{CLEANED_INPUTS},
segments AS (
    SELECT label, {expand_template("@::VARCHAR AS @", TARGET_ENCODED_COLUMNS)}, {_CROSS_KEYS}
    FROM encoded_population WHERE label IS NOT NULL
)
SELECT feature, category, count(*) AS users, sum(label)::BIGINT AS positives, avg(label) AS mean_label,
    (SELECT avg(label) FROM train_label) AS prior_mean
FROM (UNPIVOT segments ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE category)
GROUP BY feature, category"""
