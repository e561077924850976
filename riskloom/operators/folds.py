"""Assign labelled users to shuffled, reproducible folds stratified by label."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import recipe
from riskloom.functions.quoting import identifier
from riskloom.operators.ranking import (
    add_row_numbers_small_groups,
    add_running_totals_small_groups,
)
from riskloom.operators.reshape import aggregate, with_expressions
from riskloom.schema import LABEL, USER

FOLD = "fold"

# Users are ranked within buckets keyed by this many leading hex digits of their hash: 4,096 uniform buckets.
_BUCKET_DIGITS = 3


def assign_folds(
    labelled_users: DataFrame, seeds: Mapping[str, int], num_folds: int = recipe.FOLDS
) -> DataFrame:
    """Add one fold column, numbered from 1, for each column name and seed in ``seeds``.

    Within each label, users are ordered by the MD5 of ``seed:user`` and assigned to folds round-robin, so fold
    sizes differ by at most one and are independent of row order and partitioning.

    A window partitioned by label would run as only two tasks. Instead, each hash bucket is ranked separately and
    offset by the sizes of the preceding buckets. With two labels there are at most 8,192 offsets, so they are
    broadcast.
    """
    assigned = labelled_users
    for column, seed in seeds.items():
        digest = f"md5(concat('{int(seed)}:', {USER}))"
        hash_exprs = {"_digest": digest, "_bucket": f"left({digest}, {_BUCKET_DIGITS})"}
        bucket_sizes = aggregate(
            with_expressions(labelled_users, hash_exprs),
            [LABEL, "_bucket"],
            {"_users": "count(1)"},
        )
        offsets = add_running_totals_small_groups(
            bucket_sizes, [LABEL], ["_bucket"], ["_users"]
        )
        hashed = with_expressions(assigned, hash_exprs)
        ranked = add_row_numbers_small_groups(
            hashed, ["_bucket", LABEL], ["_digest", USER], "_rank"
        )
        with_offsets = ranked.join(F.broadcast(offsets), [LABEL, "_bucket"])
        fold_expr = f"int((_users_before + _rank - 1) % {num_folds} + 1) AS {identifier(column)}"
        assigned = with_offsets.selectExpr(
            *map(identifier, assigned.columns), fold_expr
        )
    return assigned
