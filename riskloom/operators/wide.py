"""Column naming for wide tables, whose column names are partly derived from data values.

These names can contain any character, so they are never interpolated into SQL; features are referenced by position.
"""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskloom.schema import LABEL, USER

_COLLISION_SUFFIX = re.compile(r"#case[0-9]+\Z")


def column_names(features: Iterable[str]) -> list[str]:
    """Return a column name for each feature, appending ``#caseN`` to resolve case-insensitive collisions.

    Spark resolves column names case-insensitively, but categories such as ``ab`` and ``AB`` are distinct.
    """
    seen: Counter[str] = Counter()
    names = []
    for feature in features:
        normalized = feature.upper().lower()
        seen[normalized] += 1
        names.append(
            feature if seen[normalized] == 1 else f"{feature}#case{seen[normalized]}"
        )
    return names


def feature_names(df: DataFrame) -> list[str]:
    """Return a wide table's feature names in column order, excluding the user and label columns."""
    return [
        _COLLISION_SUFFIX.sub("", column)
        for column in df.columns
        if column not in (USER, LABEL)
    ]


def rename_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Alias feature columns by position and return the DataFrame with a feature-to-alias mapping."""
    new_columns = [
        c if c in (USER, LABEL) else f"_f{position}"
        for position, c in enumerate(df.columns)
    ]
    feature_aliases = [column for column in new_columns if column not in (USER, LABEL)]
    return df.toDF(*new_columns), dict(
        zip(feature_names(df), feature_aliases, strict=True)
    )
