"""Brute-force reference implementation of the embeddings, using Python tokenization and a dense NumPy SVD."""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from riskloom.schema import OPERATION_COLUMNS
from tests.support import run_sql

ALL_OPERATIONS_SQL = "FROM train_op UNION ALL FROM test_op"


@dataclass
class DenseSvdModel:
    tokens: list[str]
    idf: np.ndarray | None
    singular_values: np.ndarray | None = None
    loadings: np.ndarray | None = None

    def matrix(self, counts_by_user):
        count_matrix = np.array(
            [
                [counts[token] for token in self.tokens]
                for counts in counts_by_user.values()
            ],
            dtype=float,
        )
        if self.idf is None:
            return count_matrix
        norms = np.linalg.norm(count_matrix * self.idf, axis=1, keepdims=True)
        return count_matrix * self.idf / np.where(norms > 0, norms, 1)


def load_token_counts(data_dir, column, query=ALL_OPERATIONS_SQL):
    counts_by_user = {}
    for row in run_sql(query, data_dir).to_pylist():
        text = "nan" if row[column] is None else row[column]
        counts_by_user.setdefault(row["user_id"], Counter()).update(
            re.findall(r"\w\w+", text.lower())
        )
    return counts_by_user


def fit_dense_svd(counts_by_user, weighting):
    doc_freq = Counter(token for counts in counts_by_user.values() for token in counts)
    tokens = sorted(doc_freq)
    idf = (
        np.log([(1 + len(counts_by_user)) / (1 + doc_freq[token]) for token in tokens])
        + 1
    )
    model = DenseSvdModel(
        tokens,
        idf if weighting == "tfidf" else None,
        np.zeros(10),
        np.zeros((len(tokens), 10)),
    )
    matrix = model.matrix(counts_by_user)
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    for i in range(min(10, np.linalg.matrix_rank(matrix))):
        model.singular_values[i] = singular_values[i]
        model.loadings[:, i] = right_vectors[i] * np.sign(
            max(right_vectors[i], key=abs)
        )
    return model


def assert_embeddings_match(
    embeddings_by_user,
    data_dir,
    weighting,
    fitted_on=ALL_OPERATIONS_SQL,
    applied_to=ALL_OPERATIONS_SQL,
):
    for column in OPERATION_COLUMNS:
        model = fit_dense_svd(load_token_counts(data_dir, column, fitted_on), weighting)
        counts_by_user = load_token_counts(data_dir, column, applied_to)
        assert embeddings_by_user.keys() == counts_by_user.keys()
        actual = [
            [
                embeddings_by_user[user][f"svd_{weighting}_{column}_{i}"]
                for i in range(10)
            ]
            for user in counts_by_user
        ]
        np.testing.assert_allclose(
            actual, model.matrix(counts_by_user) @ model.loadings, rtol=0, atol=1e-7
        )
