"""Streaming jobs that track user activity counts and IP address usage."""

from pyspark.sql import SparkSession

from riskloom.operators.activity import daily_counts, set_sizes
from riskloom.operators.logs import DAY
from riskloom.operators.reshape import aggregate, union_by_name, with_expressions
from riskloom.schema import SPLITS, USER
from riskloom.streaming.base import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    start_upsert_stream,
    read_stream,
    create_stateful_session,
    deduplicate_within_batches,
)


def start_daily_activity(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain operation counts per user and day. Rows with unparseable timestamps are excluded.

    The maximum daily count and the number of active days are computed at read time, so a late row updates
    a single count instead of all of the user's rows.
    """
    session = create_stateful_session(spark)
    daily_counts_df = daily_counts(
        union_by_name(
            read_stream(session, input_dir, f"{split}_op", pace) for split in SPLITS
        )
    )
    counts_job = start_upsert_stream(
        spark,
        daily_counts_df.filter(f"{DAY} IS NOT NULL"),
        [USER, DAY],
        output_dir,
        pace,
    )
    window_exprs = {
        "click_day_max": f"max(day_ops) OVER (PARTITION BY {USER})",
        "active_days": f"count(1) OVER (PARTITION BY {USER})",
    }
    return StreamJob(
        counts_job.query, lambda: with_expressions(counts_job.read(), window_exprs)
    )


def start_address_overlap(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamJob:
    """Maintain five set sizes that measure the overlap between each user's operation and transaction IPs.

    Each IP is added to its source log's set and to the union. Counting the deduplicated entries gives three
    non-decreasing sizes, from which the others are derived. The state therefore has one row per entry, and no
    task holds a user's entire set.
    """
    session = create_stateful_session(spark)
    ip_events_df = union_by_name(
        read_stream(session, input_dir, f"{split}_{log_type}", pace).selectExpr(
            USER, "ip", f"'{log_type}' AS log"
        )
        for split in SPLITS
        for log_type in ("op", "trans")
    )
    set_entries_df = deduplicate_within_batches(ip_events_df).selectExpr(
        USER, "ip", "explode(array(log, 'union')) AS address_set"
    )
    size_exprs = set_sizes(
        *(
            f"count(if(address_set = '{name}', ip, NULL))"
            for name in ("op", "trans", "union")
        )
    )
    return start_upsert_stream(
        spark,
        aggregate(set_entries_df.dropDuplicates(), [USER], size_exprs),
        [USER],
        output_dir,
        pace,
    )
