"""CLI with one subcommand per job. Cluster settings come from ``spark-submit`` or Spark's defaults."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.settings import BoostingSettings
from riskloom.plans import (
    cohort,
    deliveries,
    deployment,
    drift,
    preparation,
    publishing,
    quality,
    risk_run,
)
from riskloom.plans.feature_tables import ModelInput, write_feature_history
from riskloom.runtime.storage import write_table
from riskloom.schema import InputError
from riskloom.sources.csv_files import CsvLayout
from riskloom.sources.tables import Inputs
from riskloom.streaming import activity, scoring, transactions
from riskloom.streaming.base import Pace

Command = Callable[[SparkSession, argparse.Namespace], None]

_STREAMS = {
    "cleaning": transactions.start_cleaning,
    "amount-statistics": transactions.start_amount_statistics,
    "category-features": transactions.start_category_features,
    "daily-activity": activity.start_daily_activity,
    "address-overlap": activity.start_address_overlap,
}
_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskloom {options.job}").getOrCreate()
    try:
        options.command(spark, options)
    except (InputError, FileNotFoundError) as error:
        print(f"riskloom {options.job}: {error}", file=sys.stderr)
        return 2
    return 0


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the seven CSV inputs into the Parquet tables that the other jobs read."""
    tables = preparation.load_csv_inputs(
        spark, options.input, options.output, _build_csv_layout(options)
    )
    _show_report(preparation.describe_columns(tables))


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the rows that would break or distort a run, and write them out for review."""
    _show_report(
        quality.validate(spark, options.input, options.output).sort(
            "table_name", "rule"
        )
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the encoded population and both timed, ordered logs."""
    preparation.prepare(spark, options.input, options.output)


def _build_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the wide train and test tables, for use with any learner."""
    ModelInput.write(spark, options.input, options.output)


def _build_feature_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each user's spending and activity features as of the end of every active day."""
    write_feature_history(spark, options.input, options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the features, cross-validate the model and score every user; resumes after a stop."""
    run_args = _build_boosting_settings(options), options.seeds, options.strict_ordinals
    if options.csv:
        result, _ = risk_run.run_from_csv(
            spark,
            options.input,
            options.output,
            options.date,
            *run_args,
            _build_csv_layout(options),
        )
    else:
        result = risk_run.run(spark, options.input, options.output, *run_args)
    if options.publish:
        publishing.publish_scores(
            result.scores, result.models.mean_auc, options.publish, options.date
        )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit features and models on the train tables alone, and store them for later scoring."""
    models = deployment.train(
        spark,
        options.input,
        options.output,
        _build_boosting_settings(options),
        options.seeds,
    )
    print(f"mean held-out AUC {models.mean_auc}, deviation {models.std_auc}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the test tables with a stored model."""
    deployment.score(spark, options.model, options.input, options.output)


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write how far each feature moved each test user's score under a stored model."""
    deployment.explain(spark, options.model, options.input, options.output)


def _report_unseen_values(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the values and tokens of the test tables, marking those that a stored model has never seen."""
    batch = cohort.Cohort.new_users(Inputs(spark, options.input))
    report = drift.report_unseen_values(
        spark, deployment.current_version(spark, options.model), batch
    )
    saved_report = write_table(report, options.output, "unseen_values")
    _show_report(
        saved_report.select("column_name", "unseen_share", "unseen_user_share")
        .distinct()
        .sort("column_name")
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add delivered transaction lines to a typed table, and bad ones to a quarantine."""
    deliveries.ingest(Inputs(spark, options.input).table("trans_lines"), options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge delivered transaction lines into a stored table of per-user spending."""
    inputs = Inputs(spark, options.input)
    store = deliveries.SpendingStore(spark, options.output)
    if options.initialize:
        store.initialize(cohort.load_transaction_log(inputs))
    store.merge(inputs.table("trans_lines"))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a feature table current as log files arrive."""
    _STREAMS[options.table](
        spark, options.input, options.output, Pace(options.every)
    ).result()


def _stream_scores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep the test users' risk scores current with a stored model as log files arrive."""
    model = deployment.RiskModel.load(spark, options.model)
    scoring.start_risk_scoring(
        spark, model, options.input, options.output, Pace(options.every)
    ).result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Behavioural features and risk scores on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, command: Command) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job.add_argument("input", help="the folder of the inputs")
        job.add_argument("output", help="the folder to write under")
        job.set_defaults(command=command)
        return job

    load = add_job("load-csv", _load_csv)
    run = add_job("run", _run)
    train = add_job("train", _train)
    kv_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    for job in (load, run):
        job.add_argument(
            "--file",
            metavar="TABLE=NAME",
            help="a CSV file that is not named TABLE.csv",
            **kv_kwargs,
        )
        job.add_argument(
            "--rename",
            metavar="HEADER=COLUMN",
            help="a header that is not the column's name",
            **kv_kwargs,
        )

    add_job("validate", _validate)
    add_job("prepare", _prepare)
    add_job("features", _build_features)
    add_job("history", _build_feature_history)

    run.add_argument(
        "--csv",
        action="store_true",
        help="the inputs are CSV files; also publishes under the output",
    )
    run.add_argument(
        "--strict-ordinals",
        action="store_true",
        help="fail on an ordinal that cannot be decoded",
    )
    run.add_argument(
        "--publish",
        metavar="FOLDER",
        help="also write the scores there, named by AUC and date",
    )
    run.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="YYYY-MM-DD",
    )
    for job in (run, train):
        job.add_argument(
            "--seeds",
            type=int,
            nargs="+",
            help="cross-validate under each of these and average",
        )
        for setting in fields(BoostingSettings):
            flag = "--" + setting.name.replace("_", "-")
            job.add_argument(
                flag,
                type=setting.type,
                default=setting.default,
                help="default %(default)s",
            )

    score = add_job("score", _score)
    stream_scores = add_job("stream-scores", _stream_scores)
    for job in (
        score,
        stream_scores,
        add_job("explain", _explain),
        add_job("unseen", _report_unseen_values),
    ):
        job.add_argument(
            "--model",
            required=True,
            metavar="FOLDER",
            help="the output folder of train",
        )

    add_job("ingest", _ingest)
    add_job("merge", _merge).add_argument(
        "--initialize", action="store_true", help="first build it from the logs"
    )

    stream = add_job("stream", _stream)
    stream.add_argument("--table", required=True, choices=_STREAMS)
    for job in (stream, stream_scores):
        job.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; without it, catch up and stop",
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_csv_layout(options: argparse.Namespace) -> CsvLayout:
    return CsvLayout(dict(options.file), dict(options.rename))


def _build_boosting_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{
            setting.name: getattr(options, setting.name)
            for setting in fields(BoostingSettings)
        }
    )


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
