"""Build the population from labels and profiles, and derive the features that need no fitting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskloom import recipe
from riskloom.functions import numbers
from riskloom.functions.categories import cross_key, parse_ordinal
from riskloom.functions.quoting import identifier, literal
from riskloom.operators.reshape import union_by_name, with_expressions
from riskloom.schema import LABEL, ORDINAL_COLUMNS, USER, InputError

ColumnPairs = Mapping[str, tuple[str, str]]


def attach_profiles(labels_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Left join profiles onto labelled users and add a ``has_profile`` flag."""
    flagged_df = profiles_df.select(F.lit(True).alias("has_profile"), "*")
    joined_df = labels_df.select(USER, LABEL).join(flagged_df, USER, "left")
    return with_expressions(joined_df, {"has_profile": "has_profile IS NOT NULL"})


def build_population(
    labels_df: DataFrame, train_profiles_df: DataFrame, test_profiles_df: DataFrame
) -> DataFrame:
    """Return all labelled users, plus the remaining test users with a null label.

    Train profiles without a label are dropped. Test users that also have a label are treated as labelled.
    """
    labelled_df = attach_profiles(labels_df, train_profiles_df).drop("has_profile")
    # Avoid an anti join: Spark would push it below any repartitioning of the profiles and shuffle them twice.
    flagged_df = test_profiles_df.join(
        labels_df.selectExpr(USER, "true AS _is_labelled"), USER, "left"
    )
    return union_by_name(
        [labelled_df, flagged_df.filter("_is_labelled IS NULL").drop("_is_labelled")]
    )


def decode_ordinal_sql(column: str) -> str:
    """Return SQL that parses the band number from an ordinal profile column."""
    return parse_ordinal(
        column, missing_band=column in recipe.ORDINALS_WITH_MISSING_BAND
    )


def decode_ordinals(profiles_df: DataFrame) -> DataFrame:
    """Replace each ordinal column with its band number. Unparseable values become null."""
    return with_expressions(
        profiles_df, {column: decode_ordinal_sql(column) for column in ORDINAL_COLUMNS}
    )


def validate_ordinals(profiles_df: DataFrame) -> None:
    """Raise ``InputError`` listing every ordinal column that has unparseable, non-missing values."""
    missing = literal(recipe.MISSING_PROFILE_VALUE)
    counts_df = profiles_df.selectExpr(
        *(
            f"count_if({c} != {missing} AND {decode_ordinal_sql(c)} IS NULL)"
            for c in ORDINAL_COLUMNS
        )
    )
    if invalid := [
        f"{column} ({n:,})"
        for column, n in zip(ORDINAL_COLUMNS, counts_df.first(), strict=True)
        if n
    ]:
        raise InputError(
            f"profiles hold ordinals that cannot be decoded: {', '.join(invalid)}"
        )


def nullify_non_finite(profiles_df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    columns = [
        f.name
        for f in profiles_df.schema
        if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return with_expressions(
        profiles_df,
        {column: numbers.finite_or_null(identifier(column)) for column in columns},
    )


def product_expressions(pairs: ColumnPairs = recipe.PRODUCTS) -> dict[str, str]:
    """Return SQL for features that multiply two columns of the encoded population."""
    return {name: numbers.product(*columns) for name, columns in pairs.items()}


def ratio_expressions(pairs: ColumnPairs) -> dict[str, str]:
    """Return SQL for features that divide one column by another."""
    return {name: numbers.safe_divide(*columns) for name, columns in pairs.items()}


def cross_expressions(pairs: ColumnPairs = recipe.CROSSES) -> dict[str, str]:
    """Return SQL for feature crosses of two columns of the encoded population, such as ``17_-1``."""
    return {name: cross_key(*columns) for name, columns in pairs.items()}


def users_in_segment(
    profiles_df: DataFrame,
    segment: str,
    columns: tuple[str, str] = ("balance_avg", "service3"),
) -> DataFrame:
    """Return the users whose two ``columns``, concatenated with an underscore, equal ``segment``."""
    segments_df = profiles_df.selectExpr(USER, f"{cross_key(*columns)} AS segment")
    return segments_df.filter(f"segment = {literal(segment)}")
