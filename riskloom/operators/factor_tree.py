"""Tree-reduce the QR factors of row blocks until each matrix's remaining factors fit in one task."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

from riskloom.operators import qr_factors
from riskloom.operators.qr_factors import FACTOR_SCHEMA, Matrix
from riskloom.operators.reshape import with_expressions

cloudpickle.register_pickle_by_value(qr_factors)

BLOCK_KEYS = ["block", "column_name", "weighting"]
CELLS_PER_BLOCK = 250_000
FACTORS_PER_MERGE = 24


def merge(
    factors: DataFrame,
    blocks: int,
    finish: Callable[[pa.Table], pa.Table] = qr_factors.merge_factors,
) -> dict[Matrix, np.ndarray]:
    """Tree-reduce the factors of each matrix's ``blocks`` blocks and collect the results.

    ``finish`` performs the final reduction; by default it merges the remaining factors into one.
    """
    while blocks > FACTORS_PER_MERGE:
        blocks = ceil(blocks / FACTORS_PER_MERGE)
        factors = _group_for_merge(factors).applyInArrow(
            qr_factors.merge_factors, FACTOR_SCHEMA
        )
    merged = _group_for_merge(factors).applyInArrow(finish, FACTOR_SCHEMA)
    return {
        (row.weighting, row.column_name): qr_factors.deserialize_factor(row)
        for row in merged.collect()
    }


def _group_for_merge(factors: DataFrame) -> GroupedData:
    """Group the factors for the next level of the merge tree."""
    return with_expressions(
        factors, {"block": f"block div {FACTORS_PER_MERGE}"}
    ).groupBy(*BLOCK_KEYS)
