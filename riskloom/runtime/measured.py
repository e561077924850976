"""Tables with size statistics, so that broadcast joins and single-task execution are chosen by measured size."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from riskloom.functions.quoting import identifier
from riskloom.runtime import limits, storage, workspace

WORD_BYTES = 8
_SIZE_FILE = "_size.json"


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count and uncompressed size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def materialize(cls, df: DataFrame, name: str) -> SizedTable:
        """Materialize ``df`` as a scratch table, collecting size statistics during the write."""
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.expr("count(1) AS row_count"),
            F.expr(f"coalesce(sum({_row_size_sql(df.schema)}), 0) AS size_bytes"),
        )
        materialized_df = workspace.materialize(observed_df, name)
        return cls(materialized_df, **observation.get)

    @classmethod
    def from_arrow(cls, spark: SparkSession, table: pa.Table) -> SizedTable:
        """Create a sized table from an Arrow table of fitted parameters."""
        size_bytes = table.nbytes + table.num_rows * table.num_columns * WORD_BYTES
        return cls(spark.createDataFrame(table), table.num_rows, size_bytes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> SizedTable:
        """Load a table written by :meth:`save`."""
        manifest = storage.read_manifest(
            spark, storage.join_path(folder, name, _SIZE_FILE)
        )
        df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            storage.join_path(folder, name)
        )
        return cls(df, manifest["row_count"], manifest["size_bytes"])

    def save(self, folder: str, name: str) -> SizedTable:
        """Write the table and its size statistics under ``folder`` and return the saved copy."""
        saved_df = storage.write_table(self.rows, folder, name)
        storage.write_manifest(
            saved_df.sparkSession,
            storage.join_path(folder, name, _SIZE_FILE),
            {
                "row_count": self.row_count,
                "size_bytes": self.size_bytes,
                "schema": saved_df.schema.jsonValue(),
            },
        )
        return SizedTable(saved_df, self.row_count, self.size_bytes)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.size_bytes <= limits.BROADCAST_BYTES.of(self.rows.sparkSession)

    def bytes_by(self, column: str) -> dict[str, int]:
        """Return the total row size in bytes for each value of a low-cardinality column."""
        return dict(
            self.rows.groupBy(column)
            .agg(F.sum(F.expr(_row_size_sql(self.rows.schema))))
            .collect()
        )

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or unchanged for a shuffle join."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL estimating row size in bytes for numbers, strings, binary, numeric arrays and structs of these."""
    terms = [f"{WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        field_path = prefix + identifier(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({field_path}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"{WORD_BYTES} * (2 + coalesce(array_size({field_path}), 0))")
        elif isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{field_path}."))
    return " + ".join(terms)
