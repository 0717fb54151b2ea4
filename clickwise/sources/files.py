"""Parquet and CSV sinks and the typed CSV round trip."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.session import fresh_dir

# Microsecond timestamps with an explicit offset, so a CSV round trip keeps the
# same instants whatever session zone reads it back.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, in one folder per value of the ``partition_by`` columns if there are any."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(saved: DataFrame, path: str, partition_col: str, spread_by: Sequence[str]) -> None:
    """Replace the partitions of the Parquet table at ``path`` that ``saved`` has rows for.

    ``saved`` is read from files, because sampling its ranges reads it once more.  Each task
    writes one range of (partition, ``spread_by``): the number of files follows the size of
    the data, not tasks times partitions, and a large partition is spread over many tasks.
    """
    order = dict.fromkeys([partition_col, *spread_by])
    ranges = saved.repartitionByRange(max(1, saved.rdd.getNumPartitions()), *order)
    ranges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or an empty frame when nothing is there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


# Fields keep outer spaces, quotes are doubled, and an empty string is a pair of quotes
# while NULL is nothing at all.
CSV_OPTIONS = {
    "header": "false", "timestampFormat": CSV_TIMESTAMP_FORMAT, "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: Stands for a quoted empty field while reading; no written field can hold it, because backslashes are escaped.
_EMPTY = "\\empty"
#: Line breaks are escaped, so that a large file can still be split at any line.
_ESCAPES = [("\\", "\\-"), ("\n", "\\n"), ("\r", "\\r")]


def _with_strings(df: DataFrame, change) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def _escaped(value: Column) -> Column:
    return reduce(lambda v, pair: F.replace(v, F.lit(pair[0]), F.lit(pair[1])), _ESCAPES, value)


def _unescaped(value: Column) -> Column:
    plain = reduce(lambda v, pair: F.replace(v, F.lit(pair[1]), F.lit(pair[0])), reversed(_ESCAPES), value)
    return F.when(value == _EMPTY, "").otherwise(plain)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Headerless CSV; NULL is an empty field.  In strings, backslashes and line breaks are escaped.

    ``single_file`` writes exactly one data file.  One task produces it, so for large tables
    prefer the default (one file per partition).  All work before still runs in parallel: its
    rows are first saved as compressed columns, which are far smaller to read than shuffled rows.
    """
    out = _with_strings(df, _escaped)
    if not single_file:
        out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
        return
    staging = fresh_dir(df.sparkSession, "csv_staging")
    try:
        _in_one_partition(out, staging).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    finally:
        remove_own(df.sparkSession, staging)


def _in_one_partition(df: DataFrame, staging: str) -> DataFrame:
    """The rows of ``df``, saved in parallel at ``staging`` and read by one task.  Columns are named by place."""
    placed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    write_parquet(placed, staging)
    return df.sparkSession.read.schema(placed.schema).parquet(staging).coalesce(1)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read what ``write_csv`` wrote.  With a schema the columns are typed and malformed
    rows fail the read; without one every column is a string ``_c0``, ``_c1``..."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return _with_strings(reader.csv(path), _unescaped)


def csv_round_trip(
    df: DataFrame, path: str, schema: T.StructType | None = None, single_file: bool = True
) -> DataFrame:
    """Export ``df`` to CSV at ``path`` (which must not exist) and read it back.

    With ``schema`` the columns come back typed; without it as strings ``_c0``, ``_c1``...
    """
    write_csv(df, path, single_file=single_file)
    return read_csv(df.sparkSession, path, schema)


def _located(spark: SparkSession, path: str):
    """The store that holds ``path``, any that Spark reads, and the path as that store takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder.  A missing path is an error."""
    store, place = _located(spark, path)
    return store.getFileStatus(place).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    store, place = _located(spark, path)
    return store.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    store, place = _located(spark, path)
    return [entry.getPath().getName() for entry in store.listStatus(place)] if store.exists(place) else []


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    store, place = _located(spark, path)
    store.create(place).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made earlier in the same run."""
    store, place = _located(spark, path)
    store.delete(place, True)
