"""Expressions for tokenizing operation codes and parsing CSV records."""

from collections.abc import Sequence

from riskloom.functions.quoting import literal

# A token is a run of two or more Unicode letters, numbers or underscores.
_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
_SINGLE_LOWERCASE_TOKEN_PATTERN = r"^[a-z0-9_]{2,}+\z"

# A CSV field either has no quotes or is quoted with inner quotes doubled. The quantifiers are possessive,
# so matching takes linear time and cannot overflow the stack on long fields.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Strings that represent null in incoming CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")


def tokens(text: str) -> str:
    """Split text into lowercase tokens. Most codes are already a single token and skip the expensive extraction."""
    extract_expr = f"regexp_extract_all(lower({text}), r'{_TOKEN_PATTERN}', 0)"
    return f"if({text} RLIKE r'{_SINGLE_LOWERCASE_TOKEN_PATTERN}', array({text}), {extract_expr})"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV record into an array of unquoted fields, or null if its quoting is malformed.

    ``from_csv`` would silently repair malformed quoting, but such input must be rejected.
    """
    quoted_fields = (
        f"regexp_extract_all(concat({line}, ','), r'\\G({_CSV_FIELD_PATTERN}),', 1)"
    )
    unquote = """f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN concat({line}, ',') RLIKE r'^(?:(?:{_CSV_FIELD_PATTERN}),)++\\z'"
        f" THEN transform({quoted_fields}, {unquote}) END"
    )


def null_if_in(text: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Return null if the text is one of ``null_markers``, otherwise the text."""
    return f"if(array_contains(array({', '.join(map(literal, null_markers))}), {text}), NULL, {text})"
