"""Tests for transaction file ingestion: idempotency, partial deliveries and crash recovery."""

import pytest
from pyspark.sql.types import StructType

from riskloom.plans import cohort, deliveries
from riskloom.queries import preparation_sql
from riskloom.sources.keyed_table import AppendOnlyTable, KeyedTable
from riskloom.sources.tables import Inputs
from tests import awkward
from tests.support import assert_same_rows, collect_by_user, run_sql


@pytest.fixture
def lines(spark, awkward_dir):
    return Inputs(spark, awkward_dir).table("trans_lines")


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    store = deliveries.SpendingStore(spark, tmp_path)
    store.initialize(cohort.load_transaction_log(Inputs(spark, awkward_dir)))
    return store


def test_ingest_deduplicates_redelivered_lines(lines, awkward_dir, tmp_path):
    deliveries.ingest(lines.filter("line_no < 9"), tmp_path)
    deliveries.ingest(lines, tmp_path)
    result = deliveries.ingest(lines, tmp_path)
    assert_same_rows(
        result.transactions, run_sql(preparation_sql.ACCEPTED_LINES, awkward_dir)
    )

    quarantined_rows = result.quarantine.sort("line_no").collect()
    assert [row.line for row in quarantined_rows] == awkward.CSV_LINES[5:]
    assert [row.reason for row in quarantined_rows] == ["shape"] * 6 + ["user"] + [
        "amount"
    ] * 4 + ["time"] * 2
    new_user_row = result.transactions.filter("user_id = 'newcomer'").first()
    assert (new_user_row.amount, new_user_row.platform, new_user_row.remark) == (
        -7,
        None,
        'a "b", c\\',
    )


def test_incremental_ingest_does_not_read_stored_lines(lines, tmp_path):
    def make_delivery(day):
        return lines.selectExpr(
            f"'day_{day}.csv' AS file_name", "line_no + 60 AS line_no", "line"
        )

    file_name = lines.filter("line_no = 3").first().file_name
    lines = lines.filter(f"file_name = '{file_name}' AND line_no > 1")
    for day in range(4):
        deliveries.ingest(make_delivery(day).union(make_delivery(0)), tmp_path)
        latest_partition_df = lines.sparkSession.read.parquet(
            str(tmp_path / "transactions" / f"step={day + 1:012d}")
        )
        assert {row.file_name for row in latest_partition_df.collect()} == {
            f"day_{day}.csv"
        }
        for path in [
            *tmp_path.glob("transactions/*/*.parquet"),
            *tmp_path.glob("quarantine/*/*.parquet"),
        ]:
            path.write_text("made unreadable for the test")


def test_ingest_recovers_from_crash_before_transactions_write(
    lines, awkward_dir, tmp_path, monkeypatch
):
    original_append = AppendOnlyTable.append

    def interrupt_transactions_append(table, rows, step):
        if table.folder.endswith("transactions"):
            raise KeyboardInterrupt
        return original_append(table, rows, step)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendOnlyTable, "append", interrupt_transactions_append)
        deliveries.ingest(lines, tmp_path)
    result = deliveries.ingest(lines, tmp_path)
    assert_same_rows(
        result.transactions, run_sql(preparation_sql.ACCEPTED_LINES, awkward_dir)
    )
    assert result.quarantine.count() == len(awkward.CSV_LINES[5:])


def test_control_total_is_exact_beyond_64_bits(spark):
    line = f"u,{'9' * 18},,,,,,,,,{awkward.VALID_TIME}"
    lines_df = spark.range(2, 22).selectExpr(
        "'big.csv' AS file_name", "id AS line_no", f"'{line}' AS line"
    )
    assert deliveries.audit(lines_df).first().amount_sum == 20 * (10**18 - 1)


def test_merge_is_idempotent(store, lines, awkward_dir):
    assert {row["merge_action"] for row in collect_by_user(store.read()).values()} == {
        "unchanged"
    }
    for _ in range(2):
        store.merge(lines)
        assert_same_rows(
            store.read(), run_sql(preparation_sql.MERGED_SPENDING, awkward_dir)
        )


def test_partial_then_full_delivery_is_not_double_counted(store, lines, awkward_dir):
    store.merge(lines.filter("line_no <= 2"))
    store.merge(lines)
    assert_same_rows(
        store.read(), run_sql(preparation_sql.MERGED_SPENDING, awkward_dir)
    )


def test_merge_recovers_from_crash_after_ledger_write(
    store, lines, awkward_dir, monkeypatch
):
    def interrupt_upsert(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", interrupt_upsert)
        store.merge(lines)
    store.merge(lines)
    assert_same_rows(
        store.read(), run_sql(preparation_sql.MERGED_SPENDING, awkward_dir)
    )


def test_merge_requires_initialized_store(spark, lines, tmp_path):
    with pytest.raises(FileNotFoundError):
        deliveries.SpendingStore(spark, tmp_path).merge(lines)


def test_keyed_table_compacts_and_ignores_uncommitted_and_replayed_steps(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id long, step int"),
        ["id"],
        compact_every=3,
    )
    expected = {}
    assert table.read().isEmpty()
    for step in range(6):
        (tmp_path / f"{step:012d}-changes" / "_temporary").mkdir(parents=True)
        changes_df = spark.range(step, step + 3).selectExpr("id", f"{step} AS step")
        assert table.upsert(changes_df, step)
        assert not table.upsert(changes_df.selectExpr("id", "-1 AS step"), step)
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(table.superseded()) == 3
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.upsert(changes_df, step=0)
