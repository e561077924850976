"""Parse transaction files delivered as raw lines, recording a rejection reason for each invalid line."""

from pyspark.sql import DataFrame

from riskloom import schema
from riskloom.functions.text import parse_csv_fields, null_if_in
from riskloom.functions.times import is_valid_time
from riskloom.operators.logs import count_duplicates
from riskloom.operators.reshape import with_expressions
from riskloom.schema import AMOUNT, TIME, USER

POSITION_COLUMNS = ["file_name", "line_no"]

HEADER = "header"
ACCEPTED = "accepted"

# Maps each rejection reason to its SQL predicate. The first matching rule determines the reason.
REJECTION_RULES = {
    "shape": f"NOT array_size(fields) <=> {len(schema.TRANSACTIONS)}",
    "user": f"{USER} IS NULL",
    "amount": rf"{AMOUNT} NOT RLIKE r'^-?[0-9]{{1,18}}\z'",
    "time": f"NOT {is_valid_time(TIME)}",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and line number, with its ``line``, ``copies``, parsed fields and ``status``.

    The status is ``header``, ``accepted`` or a key of :data:`REJECTION_RULES`. Redelivered lines have
    identical text, so they are deduplicated before parsing.
    """
    deduplicated_df = count_duplicates(lines_df.select(*schema.DELIVERED_LINES.names))
    # Exploding a one-element array stops the optimiser from inlining the CSV parsing into every downstream filter.
    split_df = deduplicated_df.selectExpr(
        "*", f"explode(array({parse_csv_fields('line')})) AS fields"
    )
    field_exprs = {
        name: null_if_in(f"get(fields, {i})")
        for i, name in enumerate(schema.TRANSACTIONS.names)
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in REJECTION_RULES.items()
    )
    output_exprs = {
        "status": f"CASE WHEN line_no = 1 THEN '{HEADER}' {when_clauses} ELSE '{ACCEPTED}' END",
        AMOUNT: f"try_cast({AMOUNT} AS BIGINT)",
    }
    return with_expressions(with_expressions(split_df, field_exprs), output_exprs).drop(
        "fields"
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed transactions, with their file name and line number."""
    return parsed_df.filter(f"status = '{ACCEPTED}'").select(
        *POSITION_COLUMNS, *schema.TRANSACTIONS.names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number, raw text and ``reason``."""
    rejected_df = parsed_df.filter(f"status NOT IN ('{HEADER}', '{ACCEPTED}')")
    return rejected_df.selectExpr(*POSITION_COLUMNS, "line", "status AS reason")
