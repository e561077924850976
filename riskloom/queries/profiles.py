"""Queries over the user profiles: encodings, interactions, folds and target encodings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import recipe
from riskloom.operators import profiles
from riskloom.operators.dictionaries import (
    Dictionaries,
    free_text_sentinels,
    nominal_sentinels,
)
from riskloom.operators.folds import FOLD, assign_folds
from riskloom.operators.reshape import melt, alias_expressions
from riskloom.operators.target_encoding import (
    TargetMeans,
    cross_fit,
    profile_categories,
)
from riskloom.plans import cohort
from riskloom.plans.features import TARGET_ENCODINGS
from riskloom.plans.preparation import encode_population
from riskloom.runtime.workspace import create_unique_folder
from riskloom.schema import LABEL, NOMINAL_COLUMNS, ORDINAL_COLUMNS, USER
from riskloom.sources.tables import Inputs


def label_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join labels to raw profiles; users without a profile get nulls."""
    return profiles.attach_profiles(
        *Inputs(spark, data_dir).tables("train_label", "train_base")
    )


def ordinal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ordinal columns to integers and count each user's invalid values."""
    decoded_df = profiles.decode_ordinals(_load_population(spark, data_dir))
    invalid_count_sql = " + ".join(
        f"int({column} IS NULL)" for column in ORDINAL_COLUMNS
    )
    return decoded_df.selectExpr(
        USER, *ORDINAL_COLUMNS, f"{invalid_count_sql} AS bad_values"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save label encodings for the nominal columns, with a code and user count per value."""
    output_dir = create_unique_folder(spark, "dictionaries")
    Dictionaries.fit(_load_population(spark, data_dir), nominal_sentinels()).save(
        output_dir
    )
    return Dictionaries.load(spark, output_dir).table.rows


def auto_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the text columns that no other encoder handles."""
    users_df = _load_population(spark, data_dir)
    sentinels = free_text_sentinels(users_df)
    text_df = users_df.drop(
        *(
            column
            for column in users_df.columns
            if column != USER and column not in sentinels
        )
    )
    return (
        Dictionaries.fit(text_df, sentinels).encode(text_df) if sentinels else text_df
    )


def segment_filter(
    spark: SparkSession, data_dir: str, segment: str = recipe.WATCHED_SEGMENT
) -> DataFrame:
    """Filter the test users to one segment, defined by balance band and service flag."""
    return profiles.users_in_segment(
        Inputs(spark, data_dir).table("test_base"), segment
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each user's city and province as user counts."""
    users_df = _load_population(spark, data_dir)
    columns = recipe.FREQUENCY_COLUMNS
    encoded_df = Dictionaries.fit(users_df, nominal_sentinels(columns)).encode(
        users_df, count_columns=columns
    )
    return encoded_df.select(USER, *(f"{column}_count" for column in columns))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 pairwise products of profile columns, with one row per user and feature."""
    return melt(
        _encode_population(spark, data_dir, recipe.PRODUCTS),
        [USER],
        profiles.product_expressions(),
        "feature",
        "value",
    )


def profile_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 ratios between numeric profile columns for each user."""
    return _load_population(spark, data_dir).selectExpr(
        USER, *alias_expressions(profiles.ratio_expressions(recipe.PROFILE_RATIOS))
    )


def category_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's nine feature crosses of city or province with another attribute."""
    return _encode_population(spark, data_dir, recipe.CROSSES).selectExpr(
        USER, *alias_expressions(profiles.cross_expressions())
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled user independent stratified folds for target encoding and model training."""
    labels_df = Inputs(spark, data_dir).table("train_label").select(USER, LABEL)
    return assign_folds(
        labels_df,
        {"encoding_fold": recipe.ENCODING_SEED, "model_fold": recipe.MODEL_SEED},
    )


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold target encodings of the 12 categorical features for each labelled user."""
    encoded_df, _ = cross_fit(
        cohort.labelled_users(Inputs(spark, data_dir)), profile_categories()
    )
    return encoded_df.select(USER, LABEL, FOLD, *TARGET_ENCODINGS)


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the test users' 12 categorical features with means fitted on all labelled users."""
    inputs = Inputs(spark, data_dir)
    *_, test_users_df = inputs.tables("train_label", "train_base", "test_base")
    target_means = TargetMeans.fit(cohort.labelled_users(inputs), profile_categories())
    return target_means.encode(test_users_df, profile_categories()).select(
        USER, *TARGET_ENCODINGS
    )


def target_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the target mean lookup table for the 12 categorical features, keyed by encoded value."""
    labelled_df = _encode_population(spark, data_dir, recipe.CROSSES).filter(
        f"{LABEL} IS NOT NULL"
    )
    categories = {
        column: f"string({column})" for column in recipe.TARGET_ENCODED_COLUMNS
    } | profiles.cross_expressions()
    output_dir = create_unique_folder(spark, "target-means")
    TargetMeans.fit(labelled_df, categories).save(output_dir)
    return TargetMeans.load(spark, output_dir).report()


def _load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.load_population(Inputs(spark, data_dir))


def _encode_population(
    spark: SparkSession, data_dir: str, pairs: profiles.ColumnPairs
) -> DataFrame:
    """Encode the population, fitting label encodings only for the nominal columns in ``pairs``."""
    users_df = _load_population(spark, data_dir)
    used_columns = [
        column
        for column in NOMINAL_COLUMNS
        if any(column in pair for pair in pairs.values())
    ]
    return encode_population(
        users_df, Dictionaries.fit(users_df, nominal_sentinels(used_columns))
    )
