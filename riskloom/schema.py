"""Schemas and column groups for the input tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

USER = "user_id"
LABEL = "label"
TIME = "tm_diff"
AMOUNT = "amount"

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# Unordered categorical profile columns.
NOMINAL_COLUMNS = (
    "sex",
    "provider",
    "province",
    "city",
    "verified",
    "regist_type",
    "agreement1",
    "agreement2",
    "agreement3",
    "agreement4",
    "service3",
)

# Ordered categorical profile columns, formatted as "level N" or "category N".
ORDINAL_COLUMNS = (
    "level",
    "balance",
    "balance_avg",
    "balance1",
    "balance1_avg",
    "balance2",
    "balance2_avg",
    "product1_amount",
    "product2_amount",
    "product3_amount",
    "product4_amount",
    "product5_amount",
    "product6_amount",
)

# Numeric profile columns.
NUMERIC_COLUMNS = (
    "age",
    "using_time",
    "acc_count",
    "agreement_total",
    "card_a_cnt",
    "oper1_cnt",
    "oper2_cnt",
    "ip_cnt",
    "login_cnt_period1",
    "login_cnt_period2",
    "login_cnt_avg",
    "login_days_cnt",
    "product7_cnt",
    "product7_fail_cnt",
)

# Profile columns that are present in the input but too sparse to use as features.
UNUSED_PROFILE_COLUMNS = ("service3_level",)

# Low-cardinality categorical transaction columns.
CATEGORY_COLUMNS = ("platform", "tunnel_in", "tunnel_out", "type1", "type2")

# The mode and type of each operation.
OPERATION_COLUMNS = ("op_mode", "op_type")

# The IP address and its subnet, present in both logs.
ADDRESS_COLUMNS = ("ip", "ip_3")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


LABELS = StructType([*_string_fields(USER), StructField(LABEL, IntegerType())])
PROFILES = StructType(
    [
        *_string_fields(USER, *NOMINAL_COLUMNS, *ORDINAL_COLUMNS),
        *(
            StructField(c, DoubleType() if c == "login_cnt_avg" else LongType())
            for c in NUMERIC_COLUMNS
        ),
        *_string_fields(*UNUSED_PROFILE_COLUMNS, "signup_channel", "device_model"),
    ]
)
OPERATIONS = StructType(
    _string_fields(USER, "op_type", "op_mode", *ADDRESS_COLUMNS, TIME)
)
TRANSACTIONS = StructType(
    [
        *_string_fields(USER),
        StructField(AMOUNT, LongType()),
        *_string_fields(*CATEGORY_COLUMNS, *ADDRESS_COLUMNS, "remark", TIME),
    ]
)
DELIVERED_LINES = StructType(
    [
        *_string_fields("file_name"),
        StructField("line_no", LongType()),
        *_string_fields("line"),
    ]
)

SCHEMAS = {
    "train_label": LABELS,
    "train_base": PROFILES,
    "test_base": PROFILES,
    "train_op": OPERATIONS,
    "test_op": OPERATIONS,
    "train_trans": TRANSACTIONS,
    "test_trans": TRANSACTIONS,
    "trans_lines": DELIVERED_LINES,
}

LOG_TABLES = ("train_op", "test_op", "train_trans", "test_trans")

# The seven tables that a full run reads.
RUN_TABLES = ("train_label", "train_base", "test_base", *LOG_TABLES)

# Schema columns that no feature depends on, by table type. Input files may omit them.
_OPTIONAL_COLUMNS = {
    "base": (*UNUSED_PROFILE_COLUMNS, "signup_channel", "device_model"),
    "op": ADDRESS_COLUMNS,
    "trans": ("remark",),
}


class InputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


def required_columns(table_name: str) -> list[str]:
    """Return the names of the table's required columns."""
    optional_columns = _OPTIONAL_COLUMNS.get(table_name.partition("_")[2], ())
    return [name for name in SCHEMAS[table_name].names if name not in optional_columns]
