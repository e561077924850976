"""Load and validate the Parquet input tables for a run."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import storage
from riskloom.runtime.parallel import map_in_parallel
from riskloom.schema import InputError, required_columns


def get_table_file_name(table_name: str) -> str:
    """Return the file or directory name of an input table."""
    return f"{table_name}.parquet"


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise an error listing the missing ones."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{table_name} lacks the required columns: {', '.join(missing_columns)}"
        )
    return df


def open_tables(
    spark: SparkSession,
    open_table: Callable[[str], DataFrame],
    table_names: Sequence[str],
) -> list[DataFrame]:
    """Open tables in parallel, reporting all missing tables and columns in a single error."""

    def try_open_table(table_name: str) -> DataFrame | InputError:
        try:
            return open_table(table_name)
        except InputError as error:
            return error

    results = map_in_parallel(spark, try_open_table, table_names)
    errors = [str(result) for result in results if isinstance(result, InputError)]
    if errors:
        raise InputError("; ".join(errors))
    return results


class Inputs:
    """Lazily loads the input tables in a directory and validates their required columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[str, DataFrame] = {}

    def path(self, table_name: str) -> str:
        """Return the path to a table."""
        return storage.join_path(self.folder, get_table_file_name(table_name))

    def table(self, name: str) -> DataFrame:
        """Return a table, including any columns not in its declared schema."""
        if name not in self._opened:
            if not storage.exists(self.spark, self.path(name)):
                raise InputError(
                    f"input table {name} is missing: {self.path(name)} does not exist"
                )
            df = self.spark.read.parquet(self.path(name))
            self._opened[name] = require_columns(df, required_columns(name), name)
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, reporting all missing tables and columns in a single error."""
        open_tables(
            self.spark, self.table, [name for name in names if name not in self._opened]
        )
        return [self._opened[name] for name in names]
