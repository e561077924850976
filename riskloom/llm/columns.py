"""Column helpers that let operators read and pass through input columns with arbitrary names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quoting import identifier

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
WORD = NON_SPACE + "+"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string and replace null with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace; return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements smaller than ``value`` in a sorted, non-empty array using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build ``doc``, a null-safe join key of id and text checksum that sorts by id and distinguishes reused ids."""
    return F.struct(
        named(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("checksum")
    ).alias("doc")


def content_hash(df: DataFrame) -> Column:
    """Hash all hashable columns, for use as a tie-breaker that is deterministic across task retries."""
    return F.xxhash64(
        *(
            named(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def to_positional_columns(df: DataFrame) -> list[Column]:
    """Alias the columns of ``df`` to positional names to avoid collisions with an operator's internal columns."""
    return [
        named(name).alias(alias)
        for name, alias in zip(df.columns, positional_column_names(df))
    ]


def positional_column_names(df: DataFrame) -> list[str]:
    """Return the aliases assigned by :func:`to_positional_columns`."""
    return [f"carried_{position}" for position in range(len(df.columns))]


def restore_columns(df: DataFrame, *result_cols: str) -> list[Column]:
    """Undo :func:`to_positional_columns` and append ``result_cols``, which replace input columns of the same name."""
    original_cols = [
        F.col(alias).alias(name)
        for name, alias in zip(df.columns, positional_column_names(df))
        if name.lower() not in result_cols
    ]
    return [*original_cols, *map(F.col, result_cols)]
