"""Helpers for building inputs and comparing results."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.runtime import limits
from riskloom.schema import SCHEMAS

LARGE_DATA_CONF = {
    limits.GROUP_ROWS.setting: 12,
    limits.BROADCAST_BYTES.setting: 0,
    limits.MAX_DENSE_VOCABULARY.setting: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_input_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def write_inputs(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping] | pa.Table]
) -> str:
    """Append one Parquet file to each given table under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
        )
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables under ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            conn.register(
                name,
                (
                    pq.read_table(table_path)
                    if table_path.exists()
                    else make_input_table(name, [])
                ),
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        t.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for t in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        values = (table[name].drop_null().to_numpy() for table in (actual, expected))
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-7, err_msg=name)


def collect_by_user(df: DataFrame) -> dict[str, dict]:
    """Collect rows into a dict keyed by ``user_id``, asserting one row per user."""
    rows = df.toArrow().to_pylist()
    rows_by_user = {row["user_id"]: row for row in rows}
    assert len(rows_by_user) == len(rows)
    return rows_by_user


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float | None:
    """Compute exact ROC AUC over all positive-negative pairs, or return None if either class is absent."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(((positives > negatives) + 0.5 * (positives == negatives)).mean())


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def track_concurrency(func: Callable, concurrency_counts: list[int]) -> Callable:
    """Wrap ``func`` so that each call appends the number of active calls to ``concurrency_counts``."""
    active_calls = []

    def wrapper(*args):
        active_calls.append(None)
        try:
            time.sleep(0.2)
            concurrency_counts.append(len(active_calls))
            return func(*args)
        finally:
            active_calls.pop()

    return wrapper
