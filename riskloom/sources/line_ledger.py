"""Track the ingested lines of each file in a bitmap, using one bit per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.reshape import aggregate
from riskloom.operators.skew import KeySet
from riskloom.runtime.workspace import materialize
from riskloom.sources.keyed_table import KeyedTable

_LINE_BLOCK_KEYS = ["file_name", "stretch"]
_LEDGER_SCHEMA = "file_name string, stretch long, taken long"


class LineLedger:
    """Stores one bitmap per 64-line block of a file. A batch reads only its own files' bitmaps, never stored lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, StructType.fromDDL(_LEDGER_SCHEMA), _LINE_BLOCK_KEYS
        )

    def claim(self, lines_df: DataFrame, step: int) -> DataFrame | None:
        """Record and return the lines not ingested before ``step``, or return ``None`` if there are none.

        Retrying a step overwrites its ledger entries. The caller's final write for a step therefore also commits
        the ledger: until then, the next batch reuses the same step number.
        """
        file_keys = KeySet(lines_df.select("file_name").distinct())
        ledger_df = materialize(
            self._table.rows_of(file_keys, before=step), "known_lines"
        )
        indexed_df = lines_df.selectExpr(
            "*",
            "shiftright(line_no, 6) AS stretch",
            "shiftleft(1L, int(line_no & 63)) AS bit",
        )
        new_lines_df = materialize(
            indexed_df.join(ledger_df, _LINE_BLOCK_KEYS, "left").filter(
                "coalesce(taken, 0) & bit = 0"
            ),
            "new_lines",
        )
        if new_lines_df.isEmpty():
            return None
        self._table.put(
            aggregate(
                new_lines_df,
                _LINE_BLOCK_KEYS,
                {"taken": "bit_or(bit | coalesce(taken, 0))"},
            ),
            step,
        )
        return new_lines_df.select(*lines_df.columns)
