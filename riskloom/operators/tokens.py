"""Sparse user-by-token matrices of the operation log, stored as one row per non-zero entry."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom import recipe
from riskloom.functions.categories import fill_null
from riskloom.functions.quoting import literal
from riskloom.functions.text import tokens
from riskloom.operators.reshape import aggregate, melt, with_expressions
from riskloom.operators.skew import apply_per_user, estimate_task_count
from riskloom.runtime import limits
from riskloom.runtime.measured import WORD_BYTES, SizedTable
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.workspace import materialize_buckets
from riskloom.schema import OPERATION_COLUMNS, USER

TERM_KEYS = ["column_name", "token"]


def count_tokens(
    operations: DataFrame,
    columns: Sequence[str] = OPERATION_COLUMNS,
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``token_count`` per user, column and token; a null value counts as the token ``nan``.

    Values with no tokens produce a null-token row so that no user is dropped. Counts are order-independent,
    so no per-user document is built. By default, ``tasks`` is estimated from the log's row count.
    """

    def tokenize_and_count(df: DataFrame) -> DataFrame:
        melted = melt(
            df,
            [USER],
            {c: fill_null(c, recipe.MISSING_TOKEN) for c in columns},
            "column_name",
            "text",
        )
        occurrences = melted.selectExpr(
            USER, "column_name", f"explode_outer({tokens('text')}) AS token"
        )
        return aggregate(occurrences, [USER, *TERM_KEYS], {"token_count": "count(1)"})

    tasks = tasks or estimate_task_count(operations, limits.TOKEN_TASK_ROWS)
    return apply_per_user(
        operations.select(USER, *columns), tokenize_and_count, tasks=tasks
    )


@dataclass(frozen=True)
class TokenCounts:
    """The result of :func:`count_tokens`, materialized because both fitting and embedding read it."""

    rows: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(
        cls,
        operations: DataFrame,
        columns: Sequence[str] = OPERATION_COLUMNS,
        tasks: int | None = None,
    ) -> TokenCounts:
        """Materialize token counts bucketed by user, so per-user steps reuse the bounded tasks without a shuffle."""
        tasks = tasks or estimate_task_count(operations, limits.TOKEN_TASK_ROWS)
        counts = count_tokens(operations, columns, tasks)
        return cls(
            materialize_buckets(counts, "token_counts", USER, tasks), tuple(columns)
        )

    def vocabulary(self) -> SizedTable:
        """Compute ``doc_freq`` (the number of users) and smoothed ``idf`` per column and token.

        IDF is ln((1 + num_users) / (1 + doc_freq)) + 1, so a token shared by all users still has weight 1.
        """
        doc_freqs = aggregate(
            self.rows.filter("token IS NOT NULL"), TERM_KEYS, {"doc_freq": "count(1)"}
        )
        all_users = (
            self.rows.filter(f"column_name = {literal(self.columns[0])}")
            .select(USER)
            .distinct()
        )
        freq_table, num_users = run_in_parallel(
            self.rows.sparkSession,
            lambda: SizedTable.materialize(doc_freqs, "vocabulary"),
            all_users.count,
        )
        with_idf = with_expressions(
            freq_table.rows, {"idf": f"ln((1D + {num_users}) / (1 + doc_freq)) + 1"}
        )
        return SizedTable(
            with_idf,
            freq_table.row_count,
            freq_table.size_bytes + WORD_BYTES * freq_table.row_count,
        )

    def tfidf(self) -> DataFrame:
        """Compute the TF-IDF ``weight`` per user, column and token, L2-normalized per user and column."""
        vocabulary = self.vocabulary()
        cells = self.rows.join(vocabulary.join_side(), TERM_KEYS)
        squared_norm = "sum(pow(token_count * idf, 2))"
        if vocabulary.fits_broadcast:
            cells = with_expressions(
                cells,
                {"squares": f"{squared_norm} OVER (PARTITION BY {USER}, column_name)"},
            )
        else:
            document_keys = [USER, "column_name"]
            cells = cells.join(
                aggregate(cells, document_keys, {"squares": squared_norm}),
                document_keys,
            )
        return cells.selectExpr(
            USER,
            *TERM_KEYS,
            "doc_freq",
            "idf",
            "token_count * idf / sqrt(squares) AS weight",
        )
