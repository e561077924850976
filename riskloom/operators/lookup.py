"""Join to fitted lookup tables, using broadcasting or salting to avoid skew from hot keys."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.categories import pair_key
from riskloom.functions.quoting import identifier, literal
from riskloom.operators.reshape import aggregate, join_blocks, melt
from riskloom.runtime import limits
from riskloom.runtime.measured import SizedTable
from riskloom.schema import USER

_NUM_SALTS = 4096


def join_many_to_one(
    df: DataFrame,
    table: SizedTable,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a table that has at most one row per join key.

    The table is broadcast if its measured size is small enough. Otherwise, the join is salted with a hash of the
    ``spread_by`` column, and each table row is replicated for the salts that occur with its key.
    """
    if table.fits_broadcast:
        return df.join(table.join_side(), list(keys), how)
    return _salted_join(df, table.rows, keys, spread_by, how)


def look_up(
    users: DataFrame,
    lookup_exprs: Mapping[str, str],
    table: SizedTable,
    on: tuple[str, str],
    entry_expr: str,
) -> tuple[DataFrame, dict[str, str]]:
    """Fetch one entry from ``table`` per user and lookup, or null if there is no match.

    The join strategy is chosen per lookup: the smallest are broadcast, as long as their combined size fits the limit.

    Args:
        users: one row per user.
        lookup_exprs: SQL for the string to look up, keyed by lookup name.
        table: one row per lookup name and string value.
        on: the columns of ``table`` that hold the lookup name and string value.
        entry_expr: SQL over ``table`` for the entry to fetch.

    Returns:
        ``users`` with one added column per lookup, and a mapping from lookup name to added column name.
    """
    entry_columns = {name: f"_entry_{i}" for i, name in enumerate(lookup_exprs)}
    oversized_names = _find_oversized_names(table, on[0])
    for lookup_fn, is_oversized in (
        (_shuffle_lookup, True),
        (_broadcast_lookup, False),
    ):
        if names := [
            name for name in lookup_exprs if (name in oversized_names) == is_oversized
        ]:
            keys = {
                entry_columns[name]: pair_key(literal(name), lookup_exprs[name])
                for name in names
            }
            lookup_df = table.rows.filter(F.col(on[0]).isin(names))
            users = lookup_fn(
                users,
                keys,
                lookup_df.selectExpr(
                    f"{pair_key(*on)} AS _key", f"{entry_expr} AS _entry"
                ),
            )
    return users, entry_columns


def _find_oversized_names(table: SizedTable, name_column: str) -> set[str]:
    if table.fits_broadcast:
        return set()
    sizes = table.bytes_by(name_column)
    names = sorted(sizes, key=sizes.get)
    limit = limits.BROADCAST_BYTES.of(table.rows.sparkSession)
    return {
        name
        for name, total in zip(names, accumulate(map(sizes.get, names)), strict=True)
        if total > limit
    }


def _broadcast_lookup(
    users: DataFrame, keys: Mapping[str, str], entries: DataFrame
) -> DataFrame:
    """Run one broadcast join per key. The joins share a build side, so Spark broadcasts the table only once."""
    broadcast_df = F.broadcast(entries)
    for column, key in keys.items():
        users = users.join(
            broadcast_df.toDF(f"{column}_key", column),
            F.expr(f"{column}_key = {key}"),
            "left",
        )
    return users.drop(*(f"{column}_key" for column in keys))


def _shuffle_lookup(
    users: DataFrame, keys: Mapping[str, str], entries: DataFrame
) -> DataFrame:
    """Unpivot the keys and look them all up in a single salted join."""
    matched = _salted_join(
        melt(users, [USER], keys, "_column", "_key"), entries, ["_key"], USER, "inner"
    )
    user_entries = aggregate(
        matched,
        [USER],
        {c: f"max(if(_column = {literal(c)}, _entry, NULL))" for c in keys},
    )
    return join_blocks(users, user_entries).select(
        *map(identifier, [*users.columns, *keys])
    )


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
