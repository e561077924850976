"""Compute low-dimensional embeddings of each user's operations, one per log column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom import recipe
from riskloom.functions.quoting import literal
from riskloom.operators.lookup import join_many_to_one
from riskloom.operators.qr_factors import COUNTS, TFIDF
from riskloom.operators.reshape import aggregate, melt
from riskloom.operators.svd import decompose
from riskloom.operators.tokens import TERM_KEYS, TokenCounts
from riskloom.runtime import storage
from riskloom.runtime.measured import SizedTable
from riskloom.schema import USER

WEIGHTINGS = (TFIDF, COUNTS)

_TABLE = "token_loadings"
_MANIFEST = "embeddings.json"


@dataclass(frozen=True)
class Embeddings:
    """Fitted token loadings.

    Attributes:
        table: one row per ``column_name`` and ``token``, with its ``idf`` and one array of loadings per weighting.
        singular_values: keyed by weighting and then by column, in descending order.
    """

    table: SizedTable
    singular_values: Mapping[str, Mapping[str, Sequence[float]]]

    @classmethod
    def fit(
        cls,
        counts: TokenCounts,
        weightings: Sequence[str] = WEIGHTINGS,
        num_components: int = recipe.EMBEDDING_SIZE,
    ) -> Embeddings:
        """Fit the vocabulary, IDF and ``num_components`` components for each weighting and column."""
        svd = decompose(counts.rows, counts.vocabulary(), weightings, num_components)
        singular_values = {
            weighting: {
                c: svd.singular_values.get(
                    (weighting, c), np.zeros(num_components)
                ).tolist()
                for c in counts.columns
            }
            for weighting in weightings
        }
        return cls(svd.loadings, singular_values)

    def embed(self, counts: DataFrame) -> DataFrame:
        """Return one row per user in ``counts``, with ``unseen_tokens`` and ``svd_<weighting>_<column>_<i>``.

        Out-of-vocabulary tokens are counted but otherwise ignored; a user with no known tokens gets
        zeros. Each component is a sum over the user's own tokens, so users are embedded independently.
        """
        features = {
            "unseen_tokens": "sum(if(token IS NOT NULL AND idf IS NULL, token_count, 0))"
        }
        for weighting, columns in self.singular_values.items():
            weight = "token_count * idf" if weighting == TFIDF else "token_count"
            for column, values in columns.items():
                column_weight = f"if(column_name = {literal(column)}, {weight}, NULL)"
                norm = (
                    f"sqrt(sum(pow({column_weight}, 2)))" if weighting == TFIDF else "1"
                )
                for i in range(len(values)):
                    component = (
                        f"coalesce(sum({column_weight} * {weighting}[{i}]) / {norm}, 0)"
                    )
                    features[f"svd_{weighting}_{column}_{i}"] = component
        return aggregate(
            join_many_to_one(counts, self.table, TERM_KEYS, spread_by=USER),
            [USER],
            features,
        )

    def report(self) -> DataFrame:
        """Return one row per weighting, column, component and token, with its singular value and loading."""
        vectors = melt(
            self.table.rows,
            TERM_KEYS,
            {w: w for w in self.singular_values},
            "weighting",
            "loadings",
        )
        when_clauses = " ".join(
            f"WHEN weighting = {literal(weighting)} AND column_name = {literal(column)}"
            f" THEN array({', '.join(f'{value!r}D' for value in values)})[component]"
            for weighting, columns in self.singular_values.items()
            for column, values in columns.items()
        )
        return vectors.selectExpr(
            "*", "posexplode(loadings) AS (component, loading)"
        ).selectExpr(
            "weighting",
            "column_name",
            "component",
            "token",
            f"CASE {when_clauses} END AS singular_value",
            "loading",
        )

    def save(self, directory: str) -> None:
        """Write the vocabulary, IDF, loadings and singular values to ``directory``."""
        spark = self.table.save(directory, _TABLE).rows.sparkSession
        storage.write_manifest(
            spark,
            storage.join_path(directory, _MANIFEST),
            {"singular_values": self.singular_values},
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Embeddings:
        """Load the embeddings from ``directory``."""
        manifest = storage.read_manifest(spark, storage.join_path(directory, _MANIFEST))
        return cls(
            SizedTable.load(spark, directory, _TABLE), manifest["singular_values"]
        )
