"""Uncentred truncated SVD of the user-by-token matrices. Loadings are stored as a table for any vocabulary size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import block_iteration, factor_tree, qr_factors
from riskloom.operators.qr_factors import FACTOR_SCHEMA, Matrix
from riskloom.operators.reshape import aggregate
from riskloom.operators.tokens import TERM_KEYS
from riskloom.runtime import limits
from riskloom.runtime.measured import SizedTable
from riskloom.schema import USER

_FEWEST_CELLS_PER_TASK = 50_000


@dataclass(frozen=True)
class Decomposition:
    """Truncated SVDs of several matrices. Each vector's largest entry is positive; components beyond the rank are 0.

    Attributes:
        loadings: the vocabulary, with each token's entries in the right singular vectors as one array per weighting.
        singular_values: singular values in descending order, for each matrix with at least one token.
    """

    loadings: SizedTable
    singular_values: Mapping[Matrix, np.ndarray]


def decompose(
    counts: DataFrame, vocabulary: SizedTable, weightings: Sequence[str], size: int
) -> Decomposition:
    """Compute the top ``size`` components of each column's matrix under each weighting.

    Columns with small vocabularies are factorized directly in one pass over ``counts``; the rest are solved
    iteratively. Both solvers use QR factors of the matrix itself and the same rank criterion, so their results match.
    """
    max_width = limits.MAX_DENSE_VOCABULARY.of(counts.sparkSession)
    widths = (
        vocabulary.rows.groupBy("column_name").count().collect()
        if vocabulary.row_count > max_width
        else []
    )
    wide_columns = [column for column, width in widths if width > max_width]
    is_wide = F.col("column_name").isin(wide_columns)
    direct_svd = _decompose_by_qr(
        counts, vocabulary.rows.filter(~is_wide).toArrow(), weightings, size
    )
    if not wide_columns:
        return direct_svd
    loadings, sigmas = block_iteration.leading_components(
        counts, vocabulary.rows.filter(is_wide), weightings, size
    )
    all_loadings = SizedTable.materialize(
        direct_svd.loadings.rows.unionByName(loadings), "loadings"
    )
    return Decomposition(all_loadings, {**direct_svd.singular_values, **sigmas})


def _decompose_by_qr(
    counts: DataFrame, terms: pa.Table, weightings: Sequence[str], size: int
) -> Decomposition:
    terms = terms.sort_by([(key, "ascending") for key in TERM_KEYS])
    vocabularies = {
        c: terms.filter(pc.field("column_name") == c)
        for c in terms["column_name"].unique().to_pylist()
    }
    scaled = (
        _scaled_components(counts, vocabularies, weightings, size)
        if vocabularies
        else {}
    )
    singular_values = {
        matrix: np.linalg.norm(components, axis=1)
        for matrix, components in scaled.items()
    }
    for weighting in weightings:
        vectors = np.vstack(
            [
                np.empty((0, size)),
                *(_normalize_columns(scaled[weighting, c].T) for c in vocabularies),
            ]
        )
        loadings = pa.FixedSizeListArray.from_arrays(vectors.ravel(), size)
        terms = terms.append_column(weighting, loadings.cast(pa.list_(pa.float64())))
    return Decomposition(
        SizedTable.from_arrow(counts.sparkSession, terms), singular_values
    )


def _scaled_components(
    counts: DataFrame,
    vocabularies: Mapping[str, pa.Table],
    weightings: Sequence[str],
    size: int,
) -> dict[Matrix, np.ndarray]:
    """Compute QR factors per partition and tree-reduce them. Each user adds at most one non-zero entry per token."""
    spark = counts.sparkSession
    max_nonzeros = max(
        vocab["doc_freq"].to_numpy().sum() for vocab in vocabularies.values()
    )
    num_blocks = ceil(max_nonzeros / _FEWEST_CELLS_PER_TASK)
    idfs = {column: vocab["idf"].to_numpy() for column, vocab in vocabularies.items()}
    token_positions = pa.concat_tables(
        vocab.append_column("position", [np.arange(len(vocab), dtype="int32")])
        for vocab in vocabularies.values()
    )
    cells = counts.join(
        SizedTable.from_arrow(spark, token_positions).join_side(), TERM_KEYS
    )
    user_vectors = aggregate(
        cells,
        [USER, "column_name"],
        {"cells": "collect_list(struct(position, token_count))"},
    )
    factors = (
        user_vectors.coalesce(num_blocks)
        .selectExpr("spark_partition_id() AS block", "column_name", "cells")
        .mapInArrow(
            lambda batches: qr_factors.factor_block(batches, idfs, weightings),
            FACTOR_SCHEMA,
        )
    )
    return factor_tree.merge(
        factors, num_blocks, lambda root: qr_factors.leading_components(root, size)
    )


def _normalize_columns(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each column and make its largest-magnitude entry positive; zero columns are unchanged."""
    dominant_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
    )
    return vectors * qr_factors.reciprocal(
        np.sign(dominant_entries) * np.linalg.norm(vectors, axis=0)
    )
