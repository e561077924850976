"""Declarative feature configuration: feature names and definitions.

Feature names are part of the published tables and saved models, so their spelling (including spaces, asterisks
and typos) must not change.
"""

# Sentinels for missing values.
MISSING_PROFILE_VALUE = r"\N"
MISSING_FREE_TEXT = "-1"
MISSING_CATEGORY = "-999"
MISSING_TOKEN = "nan"

# Profile columns whose nulls are filled with the profile sentinel.
FILLED_PROFILE_COLUMNS = (
    "sex",
    "provider",
    "province",
    "city",
    "level",
    "balance_avg",
    "balance1_avg",
)

# Ordinal columns that encode missing values as a separate band, -1.
ORDINALS_WITH_MISSING_BAND = ("level", "balance_avg", "balance1_avg")

# Profile columns to frequency-encode.
FREQUENCY_COLUMNS = ("city", "province")

# Feature name -> the two profile columns to multiply.
PRODUCTS = {
    "using_time_service3": ("using_time", "service3"),
    "using_time_level": ("using_time", "level"),
    "service3_balance_avg": ("service3", "balance_avg"),
    "product7_cnt * product7_fail_cnt": ("product7_cnt", "product7_fail_cnt"),
    "sex*using_time": ("sex", "using_time"),
    "product7_cnt*2": ("product7_cnt", "product7_cnt"),
    "using_time*agreement_total": ("using_time", "agreement_total"),
    "using_time_age": ("using_time", "age"),
    "age*acc_count": ("age", "acc_count"),
    "sex*age": ("sex", "age"),
    "using_time * regist_type": ("using_time", "regist_type"),
    "using_time * card_a_cnt": ("using_time", "card_a_cnt"),
    "using_time * oper1_cnt": ("using_time", "oper1_cnt"),
    "agreement_total * login_days_cnt": ("agreement_total", "login_days_cnt"),
    "age * oper1_cnt": ("age", "oper1_cnt"),
    "login_cnt_period1 * product6_amount": ("login_cnt_period1", "product6_amount"),
    "login_cnt_avg * sex": ("login_cnt_avg", "sex"),
    "login_cnt_avg * ip_cnt": ("login_cnt_avg", "ip_cnt"),
    "age * agreement3": ("age", "agreement3"),
}

# Feature name -> (numerator, denominator), both profile columns.
PROFILE_RATIOS = {
    "product7_fail_ratio": ("product7_fail_cnt", "product7_cnt"),
    "login_cnt_peridod_ratio": ("login_cnt_period1", "login_cnt_period2"),
    "using_time_acc_count_ritio": ("using_time", "acc_count"),
    "oper1_cnt_oper2_cnt_ritio": ("oper1_cnt", "oper2_cnt"),
    "agreement_total_acc_count": ("agreement_total", "acc_count"),
    "login_cnt_period1_acc_count": ("login_cnt_period1", "acc_count"),
    "login_cnt_period2_acc_count": ("login_cnt_period2", "acc_count"),
    "ip_cnt_acc_count": ("ip_cnt", "acc_count"),
    "login_cnt_avg_acc_count": ("login_cnt_avg", "acc_count"),
    "login_days_cnt_acc_count": ("login_days_cnt", "acc_count"),
    "product7_cnt_acc_count": ("product7_cnt", "acc_count"),
    "product7_fail_cnt_acc_count": ("product7_fail_cnt", "acc_count"),
}

# Feature name -> (numerator, denominator), at least one of which is derived from the logs.
ACTIVITY_RATIOS = {
    "user_amount_per_days": ("user_amount_sum", "user_trans_days_diff_nuniq"),
    "user_amount_per_cnt": ("user_amount_sum", "user_amount_cnt"),
    "oper1_user_amount_cnt": ("oper1_cnt", "user_amount_cnt"),
    "oper2_user_amount_cnt": ("oper2_cnt", "user_amount_cnt"),
    "ctr": ("op_count", "user_amount_cnt"),
    "user_amount_cnt_acc_count": ("user_amount_cnt", "acc_count"),
}

# Amount statistics are computed separately for the transactions after each day and hour cutoff.
DAY_CUTOFFS = (15, 10, 7)
HOUR_CUTOFFS = (0, 6, 10, 12, 18, 24)

# Categorical transaction columns with a latest event time feature for each value.
LAST_TIME_COLUMNS = ("type1", "type2")

# The transaction type (type1) whose first day of occurrence is a feature.
WATCHED_TYPE = "45a1168437c708ff"

# The segment (raw balance_avg and service3 values) whose users are listed for review.
WATCHED_SEGMENT = "level 21_category 1"

# Feature cross name -> the two profile columns to combine.
CROSSES = {
    "city_level": ("city", "level"),
    "city_balance_avg": ("city", "balance_avg"),
    "city_age": ("city", "age"),
    "city_verified": ("city", "verified"),
    "city_agreement_total": ("city", "agreement_total"),
    "city_acc_count": ("city", "acc_count"),
    "province_age": ("province", "age"),
    "province_verified": ("province", "verified"),
    "province_acc_count": ("province", "acc_count"),
}

# Profile columns to target-encode, in addition to all the feature crosses.
TARGET_ENCODED_COLUMNS = ("province", "city", "agreement_total")

# The number of dimensions of each operation embedding.
EMBEDDING_SIZE = 10

# The number of folds, and the fold assignment seeds for target encoding and model training.
FOLDS = 5
ENCODING_SEED = 44
MODEL_SEED = 2020

# The number of top features, by importance, to publish and to keep in the reduced model.
PUBLISHED_FEATURES = 457
SLIM_FEATURES = 310
