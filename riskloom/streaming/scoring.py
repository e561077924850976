"""Streaming jobs that apply fitted encoders and models to incoming rows, without refitting them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import schema
from riskloom.model.vectors import to_vectors
from riskloom.operators import tallies
from riskloom.operators.logs import SOURCE, union_logs
from riskloom.operators.reshape import join_blocks
from riskloom.operators.skew import KeySet
from riskloom.operators.target_encoding import TargetMeans
from riskloom.plans.deployment import RiskModel
from riskloom.plans.features import (
    TARGET_ENCODINGS,
    features_from_tallies,
    build_target_encoding_block,
)
from riskloom.runtime import storage
from riskloom.runtime.workspace import materialize, scratch_scope
from riskloom.schema import USER
from riskloom.sources.keyed_table import AppendOnlyTable, KeyedTable
from riskloom.sources.tables import Inputs
from riskloom.streaming.base import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    has_files,
    read_stream,
    start,
)

_LOG_TYPES = ("op", "trans")
_SCORE_SCHEMA = f"{USER} string, op_rows long, trans_rows long, prob double"


def start_target_encoding(
    spark: SparkSession,
    fit_dir: str,
    input_dir: str,
    output_dir: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Target-encode incoming test profiles using the means saved in ``fit_dir``, and append them to a table."""
    target_means = TargetMeans.load(spark, fit_dir)
    schema_ddl = ", ".join(
        [f"{USER} string", *(f"{name} double" for name in TARGET_ENCODINGS)]
    )
    table = AppendOnlyTable(
        spark, storage.join_path(output_dir, "table"), StructType.fromDDL(schema_ddl)
    )

    def encode_batch(profiles_df: DataFrame, batch_id: int) -> None:
        encoded_df, _ = build_target_encoding_block(profiles_df, target_means)
        table.append(encoded_df, batch_id)

    writer = read_stream(
        spark, input_dir, "test_base", trigger_config
    ).writeStream.foreachBatch(encode_batch)
    return StreamJob(start(writer, output_dir, trigger_config), table.read)


def start_risk_scoring(
    spark: SparkSession,
    model: RiskModel,
    input_dir: str,
    output_dir: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> StreamJob:
    """Maintain the latest risk score for each test user as their operations and transactions arrive."""
    inputs = Inputs(spark, input_dir)
    events_df = union_logs(
        {
            log_type: read_stream(spark, input_dir, f"test_{log_type}", trigger_config)
            for log_type in _LOG_TYPES
        }
    )
    scorer = _IncrementalScorer(
        model,
        inputs.table("test_base"),
        KeyedTable(
            spark,
            storage.join_path(output_dir, "tallies"),
            StructType.fromDDL(tallies.SCHEMA),
            tallies.KEYS,
        ),
        KeyedTable(
            spark,
            storage.join_path(output_dir, "table"),
            StructType.fromDDL(_SCORE_SCHEMA),
            [USER],
        ),
    )
    if scorer.scores.last_step() is None and not any(
        has_files(inputs, f"test_{log_type}") for log_type in _LOG_TYPES
    ):
        with scratch_scope(spark):
            scorer.rescore(scorer.profiles, scorer.counted.read(), step=0)
    return StreamJob(
        start(
            events_df.writeStream.foreachBatch(scorer.take), output_dir, trigger_config
        ),
        scorer.scores.read,
    )


@dataclass(frozen=True)
class _IncrementalScorer:
    """Rescores users from their profiles and the running aggregates (tallies) of their events.

    Raw events are not stored. A high-volume user's aggregates would not fit in one state store entry, so they are
    kept in a keyed table. Each micro-batch reads only its own users' aggregates and rewrites those that change.
    """

    model: RiskModel
    profiles: DataFrame
    counted: KeyedTable
    scores: KeyedTable

    def take(self, events_df: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch and rescore its users. The first step scores all users, even those without events.

        Scores are written last and commit the step. Until then, a replay starts from the same aggregates.
        """
        step = batch_id + 1
        if self.scores.is_repeat(step):
            return
        with scratch_scope(self.profiles.sparkSession):
            operations_df = events_df.filter(f"{SOURCE} = 'op'").select(
                *schema.OPERATIONS.names
            )
            transactions_df = events_df.filter(f"{SOURCE} = 'trans'").select(
                *schema.TRANSACTIONS.names
            )
            batch_tallies_df = materialize(
                tallies.compute_tallies(operations_df, transactions_df), "arrived"
            )
            active_users = KeySet(batch_tallies_df.select(USER).distinct())
            merged_df = materialize(
                tallies.update(
                    self.counted.rows_of(active_users, before=step), batch_tallies_df
                ),
                "tallies",
            )
            self.counted.put(merged_df.filter("changed").drop("changed"), step)
            is_first_step = self.scores.last_step() is None
            self.rescore(
                (
                    self.profiles
                    if is_first_step
                    else active_users.own_rows(self.profiles)
                ),
                merged_df,
                step,
            )

    def rescore(self, profiles_df: DataFrame, tallies_df: DataFrame, step: int) -> None:
        """Score the given profiles and upsert the results as ``step``."""
        models = self.model.models
        scores_df = models.score(
            to_vectors(
                features_from_tallies(profiles_df, tallies_df, self.model.fit),
                models.features,
            )
        )
        counts_df = tallies.row_counts(tallies_df)
        updates_df = join_blocks(scores_df, counts_df).fillna(0, counts_df.columns[1:])
        self.scores.upsert(updates_df.select(*self.scores.schema.names), step)
