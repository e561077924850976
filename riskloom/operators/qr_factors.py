"""NumPy routines for tall-and-skinny QR (TSQR) decomposition, run inside Spark tasks.

Each block of users is reduced to an R factor: a small matrix with the same singular values and right singular
vectors as the block. Stacking factors and taking the R of their QR decomposition gives the factor of the combined
blocks (Demmel, Grigori, Hoemmen and Langou, 2012). Unlike summing Gram matrices, this does not lose the smaller
components to rounding error when one user has very large counts.

This module imports nothing from the package and is pickled by value, so executors do not need it installed.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TFIDF = "tfidf"
COUNTS = "countvec"

# A matrix is keyed by (weighting, log column).
Matrix = tuple[str, str]

FACTOR_SCHEMA = (
    "weighting string, column_name string, block long, width long, factor binary"
)
VECTOR_SCHEMA = (
    "weighting string, column_name string, token string, vector array<double>"
)

# Singular values below this fraction of the largest are rounding noise and do not count towards the rank.
_RANK_TOLERANCE = 1e-12

# Number of users converted to a dense matrix at a time.
_USERS_PER_CHUNK = 8192

# Gram matrix eigenvalues below this fraction of the largest are rounding noise.
_GRAM_TOLERANCE = 1e-13


def factor_block(
    batches: Iterator[pa.RecordBatch],
    idfs: Mapping[str, np.ndarray],
    weightings: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one R factor per matrix for a ``block`` of users.

    Each input row holds the sparse ``cells`` (``position``, ``token_count``) of one user and column. Factors are
    updated incrementally, so the whole block is never held in memory.
    """
    factors: dict[Matrix, list[np.ndarray]] = {}
    for batch in batches:
        for column, idf in idfs.items():
            users = batch.filter(pc.equal(batch["column_name"], column))
            for start in range(0, len(users), _USERS_PER_CHUNK):
                block = users["block"][0].as_py()
                dense = _to_dense(
                    users["cells"].slice(start, _USERS_PER_CHUNK), len(idf)
                )
                for weighting in weightings:
                    rows = _compress_rows(
                        _normalize_rows(dense * idf) if weighting == TFIDF else dense
                    )
                    factors[weighting, column] = [
                        _compute_r_factor([*factors.get((weighting, column), ()), rows])
                    ]
    for matrix_key, (factor,) in factors.items():
        yield pa.RecordBatch.from_pylist(
            [_serialize_factor(*matrix_key, block, factor)]
        )


def merge_factors(factors: pa.Table) -> pa.Table:
    """Merge R factors that share a matrix, weighting and block into a single factor."""
    return _replace_factor(
        factors,
        _compute_r_factor(
            [deserialize_factor(record) for record in factors.to_pylist()]
        ),
    )


def leading_components(factors: pa.Table, size: int) -> pa.Table:
    """Merge all factors of a matrix and return its top right singular vectors as rows, scaled by singular value."""
    values, vectors = truncated_svd(
        _compute_r_factor(
            [deserialize_factor(record) for record in factors.to_pylist()]
        ),
        size,
    )
    return _replace_factor(factors, (vectors * values).T)


def truncated_svd(factor: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``size`` singular values and right singular vectors (as columns), zero-padded beyond the rank."""
    _, values, vectors = np.linalg.svd(factor, full_matrices=False)
    rank = np.count_nonzero(values[:size] > values[0] * _RANK_TOLERANCE)
    return pad_with_zeros(values[:rank], size), pad_with_zeros(vectors[:rank].T, size)


def factor_vectors(vectors: pa.Table) -> pa.Table:
    """Compute the R factor of one block of token vectors."""
    return _replace_factor(vectors, _compute_r_factor([_stack_vectors(vectors)]))


def factor_image(cells: pa.Table, vectors: pa.Table) -> pa.Table:
    """Multiply a sparse user block (``row``, ``token``, ``weight``) by its token vectors and return the R factor."""
    rows, tokens, weights = _to_coo(cells, vectors)
    return _replace_factor(
        cells,
        _compute_r_factor([_multiply(rows, tokens, weights, _stack_vectors(vectors))]),
    )


def multiply_transposed_block(
    cells: pa.Table, vectors: pa.Table, coefficients: Mapping[Matrix, np.ndarray]
) -> pa.Table:
    """Compute one block's contribution to ``A.T @ U``, with left vectors ``U = A @ vectors @ coefficients``."""
    rows, tokens, weights = _to_coo(cells, vectors)
    left_vectors = _multiply(
        rows,
        tokens,
        weights,
        _stack_vectors(vectors) @ coefficients[_matrix_key(cells)],
    )
    return _with_vectors(vectors, _multiply(tokens, rows, weights, left_vectors))


def apply_coefficients(
    batches: Iterator[pa.RecordBatch], coefficients: Mapping[Matrix, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Multiply each token's vector by the coefficients of its matrix."""
    for batch in batches:
        for (weighting, column), matrix_coefficients in coefficients.items():
            vectors = pa.table(batch).filter(
                (pc.field("weighting") == weighting)
                & (pc.field("column_name") == column)
            )
            if len(vectors):
                yield from _with_vectors(
                    vectors, _stack_vectors(vectors) @ matrix_coefficients
                ).to_batches()


def pad_with_zeros(values: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad the last axis to ``width``."""
    return np.pad(
        values, [*[(0, 0)] * (values.ndim - 1), (0, width - values.shape[-1])]
    )


def reciprocal(values: np.ndarray) -> np.ndarray:
    """Return the element-wise reciprocal, mapping 0 to 0."""
    return np.divide(1, values, out=np.zeros_like(values), where=values != 0)


def deserialize_factor(record: Mapping) -> np.ndarray:
    """Decode the factor in a :data:`FACTOR_SCHEMA` row into a 2-D array."""
    return np.frombuffer(record["factor"]).reshape(-1, record["width"])


def _to_dense(users: pa.ListArray, width: int) -> np.ndarray:
    cells = users.flatten()
    dense = np.zeros((len(users), width))
    rows = np.repeat(np.arange(len(users)), users.value_lengths().to_numpy())
    dense[rows, cells.field("position").to_numpy()] = cells.field(
        "token_count"
    ).to_numpy()
    return dense


def _compress_rows(rows: np.ndarray) -> np.ndarray:
    """Keep the largest-norm rows and compress the rest via their Gram matrix, which is far cheaper than QR."""
    width = rows.shape[1]
    if len(rows) <= 2 * width:
        return rows
    by_norm = np.argpartition(np.einsum("ij,ij->i", rows, rows), -width)
    largest_rows = rows[by_norm[-width:]]
    other_rows = rows[by_norm[:-width]]
    eigenvalues, eigenvectors = np.linalg.eigh(other_rows.T @ other_rows)
    is_significant = eigenvalues > eigenvalues[-1] * _GRAM_TOLERANCE
    return np.vstack(
        [
            largest_rows,
            np.sqrt(eigenvalues[is_significant, None]) * eigenvectors.T[is_significant],
        ]
    )


def _compute_r_factor(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(parts), mode="r")


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _to_coo(
    cells: pa.Table, vectors: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays of user indices, token indices into ``vectors`` and weights (L2-normalized for TF-IDF)."""
    rows = cells["row"].combine_chunks().dictionary_encode().indices.to_numpy()
    weights = cells["weight"].to_numpy()
    if cells["weighting"][0].as_py() == TFIDF:
        weights = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    return (
        rows,
        pc.index_in(cells["token"], vectors["token"].combine_chunks()).to_numpy(),
        weights,
    )


def _multiply(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(row_indices, weights * column[col_indices]) for column in dense.T]
    )


def _stack_vectors(vectors: pa.Table) -> np.ndarray:
    return (
        vectors["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _with_vectors(tokens: pa.Table, values: np.ndarray) -> pa.Table:
    vectors = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
        pa.list_(pa.float64())
    )
    return tokens.select(["weighting", "column_name", "token"]).append_column(
        "vector", vectors
    )


def _matrix_key(rows: pa.Table) -> Matrix:
    return rows["weighting"][0].as_py(), rows["column_name"][0].as_py()


def _replace_factor(block: pa.Table, factor: np.ndarray) -> pa.Table:
    return pa.Table.from_pylist(
        [_serialize_factor(*_matrix_key(block), block["block"][0].as_py(), factor)]
    )


def _serialize_factor(
    weighting: str, column: str, block: int, factor: np.ndarray
) -> dict:
    width = factor.shape[1]
    return {
        "weighting": weighting,
        "column_name": column,
        "block": block,
        "width": width,
        "factor": factor.tobytes(),
    }
