"""The leading singular vectors of matrices with any number of tokens, by locally optimal block iteration.

The method follows Knyazev's LOBPCG (2001), but on the matrix X itself and never on its square. A table holds a
few dozen numbers per token, whose columns span a search space. Each step finds the best vectors within that space
from a QR factor of X times the space, and multiplies their left vectors back through X to get new directions. All
matrices take their steps in the same jobs, and only factors of the search space's width leave the cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quoting import literal
from riskloom.operators import factor_tree, qr_factors
from riskloom.operators.factor_tree import BLOCK_KEYS
from riskloom.operators.qr_factors import (
    FACTOR_SCHEMA,
    VECTOR_SCHEMA,
    Matrix,
    pad_with_zeros,
    reciprocal,
)
from riskloom.operators.reshape import aggregate
from riskloom.operators.tokens import TERM_KEYS
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.workspace import materialize
from riskloom.schema import USER

_ROW_KEYS = ["weighting", *TERM_KEYS]
_TOKENS_PER_BLOCK = 50_000
_MAX_ITERATIONS = 500

# This many vectors are refined for each that is wanted; the spare ones widen the gap that sets the pace.
_OVERSAMPLING = 3

# A vector is found once its residual is this share of its singular value, or no more than rounding noise.
_TOLERANCE = 1e-11
_ROUNDING_EPSILON = 1e-14


def leading_components(
    counts: DataFrame, vocabulary: DataFrame, weightings: Sequence[str], size: int
) -> tuple[DataFrame, dict[Matrix, np.ndarray]]:
    """The vocabulary with one array of ``size`` loadings per weighting, and the singular values by matrix."""
    matrices = _Matrices.of(counts, vocabulary, weightings)
    width = _OVERSAMPLING * size
    noise = (
        f"transform(sequence(1, {3 * width}), i -> xxhash64(token, i) / 1E19) AS vector"
    )
    space = _explode_weightings(vocabulary, weightings).selectExpr(*_ROW_KEYS, noise)
    factors = matrices.factors_of(space)
    for _ in range(_MAX_ITERATIONS):
        space, values = matrices.refine(space, factors, width)
        factors = matrices.factors_of(space)
        if all(
            _has_converged(factors[matrix], values[matrix][:size], width)
            for matrix in factors
        ):
            loadings = _normalize_loading_signs(space, weightings, size)
            return vocabulary.join(loadings, TERM_KEYS), {
                matrix: found[:size] for matrix, found in values.items()
            }
    raise ArithmeticError(f"the embeddings did not converge in {_MAX_ITERATIONS} steps")


@dataclass(frozen=True)
class _Matrices:
    """The weighted ``cells`` in blocks of users, and the tokens that each block ``uses``.

    A block is sent the vectors of its own tokens only, so even a token that everyone has is one row per block.
    """

    cells: DataFrame
    uses: DataFrame
    user_blocks: int
    token_blocks: int

    @classmethod
    def of(
        cls, counts: DataFrame, vocabulary: DataFrame, weightings: Sequence[str]
    ) -> "_Matrices":
        tokens, entries = vocabulary.agg(F.count("*"), F.sum("doc_freq")).first()
        blocks = ceil(entries / factor_tree.CELLS_PER_BLOCK)
        block = f"pmod(xxhash64({USER}), {blocks}) AS block"
        blocked = counts.selectExpr(block, f"{USER} AS row", *TERM_KEYS, "token_count")
        uses = materialize(
            blocked.select("block", *TERM_KEYS).distinct().join(vocabulary, TERM_KEYS),
            "token_uses",
        )
        weight = f"token_count * if(weighting = {literal(qr_factors.TFIDF)}, idf, 1D) AS weight"
        cells = _explode_weightings(
            blocked.join(uses, ["block", *TERM_KEYS]), weightings
        )
        stored = materialize(
            cells.selectExpr(*BLOCK_KEYS, "row", "token", weight), "cells"
        )
        return cls(
            stored,
            uses.select("block", *TERM_KEYS),
            blocks,
            ceil(tokens / _TOKENS_PER_BLOCK),
        )

    def factors_of(self, vectors: DataFrame) -> dict[Matrix, np.ndarray]:
        """The QR factor of each matrix's columns in a table of vectors."""
        blocked = vectors.withColumn(
            "block", F.pmod(F.xxhash64("token"), F.lit(self.token_blocks))
        )
        factors = blocked.groupBy(*BLOCK_KEYS).applyInArrow(
            qr_factors.factor_vectors, FACTOR_SCHEMA
        )
        return factor_tree.merge(factors, self.token_blocks)

    def refine(
        self, space: DataFrame, factors: Mapping[Matrix, np.ndarray], width: int
    ) -> tuple[DataFrame, dict[Matrix, np.ndarray]]:
        """The next space and the singular values so far. Its thirds: the best vectors, the last, new directions."""
        whitening = {
            matrix: _compute_whitening_matrix(factor)
            for matrix, factor in factors.items()
        }
        basis = _apply_coefficients(space, whitening)
        # Near the solution the space is badly conditioned, so the basis is measured again and not trusted.
        own, images = run_in_parallel(
            space.sparkSession,
            lambda: self.factors_of(basis),
            lambda: factor_tree.merge(
                self._apply(basis, qr_factors.factor_image, FACTOR_SCHEMA),
                self.user_blocks,
            ),
        )
        values, to_kept, to_left = {}, {}, {}
        for matrix, factor in factors.items():
            exact = _compute_whitening_matrix(own[matrix])
            values[matrix], best = qr_factors.truncated_svd(
                images[matrix] @ exact, width
            )
            last = (factor @ whitening[matrix] @ exact).T @ factor[:, :width]
            to_kept[matrix] = exact @ np.hstack([best, last - best @ (best.T @ last)])
            to_left[matrix] = exact @ best * reciprocal(values[matrix])

        parts = self._apply(
            basis,
            lambda cells, vectors: qr_factors.multiply_transposed_block(
                cells, vectors, to_left
            ),
            VECTOR_SCHEMA,
        )
        sums = ", ".join(f"sum(vector[{i}])" for i in range(width))
        both = _apply_coefficients(basis, to_kept).join(
            aggregate(parts, _ROW_KEYS, {"directions": f"array({sums})"}), _ROW_KEYS
        )
        return (
            materialize(
                both.selectExpr(*_ROW_KEYS, "concat(vector, directions) AS vector"),
                "search_space",
            ),
            values,
        )

    def _apply(
        self,
        vectors: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        needed = self.uses.join(vectors, TERM_KEYS)
        return (
            self.cells.groupBy(*BLOCK_KEYS)
            .cogroup(needed.groupBy(*BLOCK_KEYS))
            .applyInArrow(kernel, schema)
        )


def _explode_weightings(rows: DataFrame, weightings: Sequence[str]) -> DataFrame:
    return rows.withColumn("weighting", F.explode(F.lit(list(weightings))))


def _apply_coefficients(
    vectors: DataFrame, coefficients: Mapping[Matrix, np.ndarray]
) -> DataFrame:
    return vectors.mapInArrow(
        lambda batches: qr_factors.apply_coefficients(batches, coefficients),
        VECTOR_SCHEMA,
    )


def _compute_whitening_matrix(factor: np.ndarray) -> np.ndarray:
    """Coefficients that turn the columns behind a QR factor into orthonormal ones, and zeros where they run out."""
    scale = reciprocal(np.linalg.norm(factor, axis=0))
    _, values, directions = np.linalg.svd(factor * scale, full_matrices=False)
    real = values > _ROUNDING_EPSILON
    return pad_with_zeros(
        scale[:, None] * directions[real].T / values[real], factor.shape[1]
    )


def _has_converged(factor: np.ndarray, values: np.ndarray, width: int) -> bool:
    """Whether multiplying back gave nothing outside the best vectors, which are the factor's first ``width``."""
    best = factor[:, :width]
    directions = factor[:, 2 * width :][:, : len(values)]
    residuals = directions - best @ (best.T @ directions)
    residuals -= best @ (best.T @ residuals)
    allowed = _TOLERANCE * values + _ROUNDING_EPSILON * (
        values[0] / 10 + np.linalg.norm(directions, axis=0)
    )
    return bool((np.linalg.norm(residuals, axis=0) <= allowed).all())


def _normalize_loading_signs(
    space: DataFrame, weightings: Sequence[str], size: int
) -> DataFrame:
    """The first ``size`` columns, each with its largest entry positive. The broadcast has one row per matrix."""
    largest = ", ".join(f"max_by(vector[{i}], abs(vector[{i}]))" for i in range(size))
    signs = F.broadcast(
        aggregate(space, ["weighting", "column_name"], {"largest": f"array({largest})"})
    )
    signed = space.join(signs, ["weighting", "column_name"]).selectExpr(
        *_ROW_KEYS,
        "transform(largest, (entry, i) -> sign(entry) * vector[i]) AS loadings",
    )
    return aggregate(
        signed,
        TERM_KEYS,
        {w: f"max(if(weighting = {literal(w)}, loadings, NULL))" for w in weightings},
    )
