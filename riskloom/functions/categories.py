"""Expressions for categorical columns: null sentinels, ordinal parsing and composite keys."""

from riskloom import recipe
from riskloom.functions.quoting import literal

# An ordinal is a band from 0 to 49, or a plain integer.
_ORDINAL_PATTERN = r"^(?:(?:level|category) [1-4]?[0-9]|-?[0-9]{1,9})\z"


def fill_null(value: str, sentinel: str) -> str:
    """Cast the value to a string and replace null with ``sentinel``."""
    return f"coalesce(string({value}), {literal(sentinel)})"


def parse_ordinal(value: str, missing_band: bool = False) -> str:
    """Parse the number from ``level N``, ``category N`` or a plain integer; return null for anything else.

    With ``missing_band``, null and the missing-value sentinel map to -1.
    """
    text = fill_null(value, recipe.MISSING_PROFILE_VALUE)
    missing_clause = (
        f"WHEN {text} = {literal(recipe.MISSING_PROFILE_VALUE)} THEN -1"
        if missing_band
        else ""
    )
    return f"CASE WHEN {text} RLIKE r'{_ORDINAL_PATTERN}' THEN int(substring_index({text}, ' ', -1)) {missing_clause} END"


def cross_key(left: str, right: str) -> str:
    """Build the feature cross key ``left_right``. Null parts become ``nan``, so the key is never null."""
    return f"concat({fill_null(left, recipe.MISSING_TOKEN)}, '_', {fill_null(right, recipe.MISSING_TOKEN)})"


def pair_key(left: str, right: str) -> str:
    """Build a composite key from two strings. The length prefix stops ("a_", "b") colliding with ("a", "_b")."""
    return f"concat(length({left}), ':', {left}, '_', {right})"
