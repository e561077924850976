"""Read and write tables and small manifests on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, FloatType

Stage = TypeVar("Stage")


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *parts)


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_completed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the tables directly under ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = hadoop_path(spark, join_path(folder, "*", "_SUCCESS"))
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or ()
    )


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> list[int | None]:
    """Return the file count and a hash of each file's path, size and modification time, for change detection."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return list(
        files_df.selectExpr(
            "count(1)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def load_if_complete(
    loader: Callable[[SparkSession, str], Stage], spark: SparkSession, path: str
) -> Stage | None:
    """Load ``path`` with ``loader``, or return ``None`` if no earlier run finished writing its manifest."""
    try:
        return loader(spark, path)
    except FileNotFoundError:
        return None


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the Parquet table ``name`` under ``folder`` in overwrite mode and read it back."""
    path = join_path(folder, name)
    df.write.options(**_parquet_options(df)).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed_table(
    df: DataFrame,
    folder: str,
    name: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`write_table`, but bucket by ``key`` so the result can be grouped or joined on it without a shuffle.

    Each task writes one file per bucket in its data, so ``df`` should be partitioned by ``key`` into a multiple of
    ``num_buckets`` partitions. Spark reads bucketing metadata only from its catalog, so the table is registered
    there temporarily; dropping it leaves the data files in place.
    """
    spark = df.sparkSession
    temp_table = f"riskloom_{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, join_path(folder, name))
    path = file_system.makeQualified(jvm_path).toString()
    writer = df.write.options(**_parquet_options(df)).bucketBy(num_buckets, key)
    try:
        writer.saveAsTable(
            temp_table,
            "parquet",
            "overwrite",
            list(partition_by) or None,
            path=path,
            compression="zstd",
        )
        if partition_by:
            # Declared partitions need a catalog lookup on every scan; undeclared ones use partition discovery.
            table_ddl = f"({spark.table(temp_table).schema.toDDL()}) USING parquet CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
            spark.sql(f"DROP TABLE {temp_table}")
            spark.sql(
                f"CREATE TABLE {temp_table} {table_ddl} LOCATION :path", {"path": path}
            )
        return spark.table(temp_table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _parquet_options(df: DataFrame) -> dict[str, Any]:
    # Arrays mix the values of many features, so dictionary encoding them only adds overhead.
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    options = {
        f"parquet.enable.dictionary#{column}.list.element": False
        for column in array_columns
    }
    # Feature arrays have long runs of zeros and missing values, which Zstandard compresses much better than Snappy.
    if any(
        isinstance(df.schema[column].dataType.elementType, FloatType | DoubleType)
        for column in array_columns
    ):
        options["compression"] = "zstd"
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = True
    return options


def write_manifest(spark: SparkSession, path: str, manifest: dict[str, Any]) -> None:
    """Write a small JSON manifest. Jobs write it last, so it also serves as a completion marker."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(json.dumps(manifest, indent=2).encode())
    finally:
        stream.close()


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a manifest written by :func:`write_manifest`, treating a truncated file as missing."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(jvm_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError as error:
        raise FileNotFoundError(f"{path} was not written to its end") from error
    finally:
        stream.close()
