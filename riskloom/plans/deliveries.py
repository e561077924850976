"""Incrementally ingest transaction files, reconcile them and merge them into the stored features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import schema
from riskloom.operators import logs, spending
from riskloom.operators.measures import aggregate_per_user, select_aggregates
from riskloom.operators.reshape import aggregate, union_by_name, with_expressions
from riskloom.operators.skew import KeySet
from riskloom.runtime import storage
from riskloom.runtime.workspace import scratch_scope
from riskloom.schema import AMOUNT, USER
from riskloom.sources.delivered_lines import (
    ACCEPTED,
    POSITION_COLUMNS,
    REJECTION_RULES,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from riskloom.sources.keyed_table import AppendOnlyTable, KeyedTable
from riskloom.sources.line_ledger import LineLedger


@dataclass(frozen=True)
class IngestedLines:
    """All data ingested so far: the typed ``transactions`` and the rejected lines in ``quarantine``."""

    transactions: DataFrame
    quarantine: DataFrame


def ingest(lines: DataFrame, output_dir: str) -> IngestedLines:
    """Append incoming lines to the ``transactions`` and ``quarantine`` tables.

    A ledger tracks ingested file positions, so full or partial redeliveries are deduplicated without scanning
    the tables. The transactions are written last and commit the step, so an interrupted run is safe to retry.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        text_if_rejected = {"line": f"if(status = '{ACCEPTED}', NULL, line)"}
        parsed = with_expressions(parse_lines(lines), text_if_rejected)
        transactions = AppendOnlyTable(
            spark,
            storage.join_path(output_dir, "transactions"),
            get_accepted_lines(parsed).schema,
        )
        quarantine = AppendOnlyTable(
            spark,
            storage.join_path(output_dir, "quarantine"),
            get_rejected_lines(parsed).schema,
        )
        step = max(transactions.steps(), default=0) + 1
        new_lines = LineLedger(
            spark, storage.join_path(output_dir, "ingested_lines")
        ).claim(parsed, step)
        if new_lines is not None:
            quarantine.append(get_rejected_lines(new_lines), step)
            transactions.append(get_accepted_lines(new_lines), step)
    return IngestedLines(transactions.read(), quarantine.read())


def audit(lines: DataFrame) -> DataFrame:
    """Count received, redelivered, accepted and rejected (by reason) lines per file, with an amount control total."""
    return aggregate(
        parse_lines(lines),
        ["file_name"],
        {
            "received_lines": "sum(copies)",
            "redelivered_lines": "sum(copies - 1)",
            "accepted": f"count_if(status = '{ACCEPTED}')",
            **{
                f"bad_{reason}": f"count_if(status = '{reason}')"
                for reason in REJECTION_RULES
            },
            "amount_sum": f"coalesce(sum(if(status = '{ACCEPTED}', CAST({AMOUNT} AS DECIMAL(38, 0)), NULL)), 0)",
        },
    )


# Maps each incrementally mergeable feature to the aggregate expression that merges it.
_MERGE_EXPRESSIONS = {
    "user_amount_cnt": "sum(user_amount_cnt)",
    "user_amount_sum": "sum(user_amount_sum)",
    "user_amount_min": "min(user_amount_min)",
    "user_amount_max": "max(user_amount_max)",
    "user_amount_mean": "try_divide(sum(user_amount_sum), sum(user_amount_cnt))",
    "user_max_time": "max(user_max_time)",
}
_STORED_COLUMNS = (
    f"{USER} string, user_amount_cnt long, user_amount_sum long, user_amount_min long, user_amount_max long,"
    " user_amount_mean double, user_max_time long, first_step long, last_step long"
)


class SpendingStore:
    """A table of per-user spending features, updated incrementally without rescanning historical logs.

    A ledger tracks the file positions merged so far. Each merge writes its ledger entries before upserting the user
    rows, and entries are valid only once their step's upsert completes. The upsert therefore commits both, and an
    interrupted merge has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = LineLedger(spark, storage.join_path(folder, "merged_lines"))
        self._users = KeyedTable(
            spark,
            storage.join_path(folder, "users"),
            StructType.fromDDL(_STORED_COLUMNS),
            [USER],
        )

    def initialize(self, transactions: DataFrame) -> None:
        """Bootstrap the feature table from the unioned transaction logs, unless it already exists."""
        if self._users.last_step() is None:
            features = _mergeable_features(logs.deduplicate_sources(transactions))
            self._users.upsert(
                features.selectExpr("*", "0L AS first_step", "0L AS last_step"), step=0
            )

    def merge(self, lines: DataFrame) -> None:
        """Upsert user features from the accepted lines that have not been merged yet."""
        previous_step = self._users.last_step()
        if previous_step is None:
            raise FileNotFoundError(
                f"{self._users.folder} holds no feature table to merge into"
            )
        step = previous_step + 1
        with scratch_scope(lines.sparkSession):
            new_lines = self._ledger.claim(
                get_accepted_lines(parse_lines(lines)).select(
                    *POSITION_COLUMNS, USER, AMOUNT, schema.TIME
                ),
                step,
            )
            if new_lines is None:
                return
            existing = self._users.rows_of(KeySet(new_lines.select(USER).distinct()))
            incoming = _mergeable_features(new_lines)
            step_exprs = {
                "first_step": f"coalesce(min(first_step), {step})",
                "last_step": f"{step}L",
            }
            self._users.upsert(
                aggregate(
                    union_by_name([existing, incoming]),
                    [USER],
                    _MERGE_EXPRESSIONS | step_exprs,
                ),
                step,
            )

    def read(self) -> DataFrame:
        """Return the current features, with each user's outcome in the latest merge as ``merge_action``."""
        step = max(self._users.last_step() or 0, 1)
        action = f"CASE {step} WHEN first_step THEN 'inserted' WHEN last_step THEN 'updated' ELSE 'unchanged' END"
        return self._users.read().selectExpr(
            USER, *_MERGE_EXPRESSIONS, f"{action} AS merge_action"
        )


def _mergeable_features(transactions: DataFrame) -> DataFrame:
    measures = select_aggregates(
        [*spending.amount_statistics(), spending.last_time()], *_MERGE_EXPRESSIONS
    )
    return aggregate_per_user(logs.with_times(transactions), measures)
