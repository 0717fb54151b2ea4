"""Sinks for streaming aggregates and helpers to run and read streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickwise.sources.files import names_in, path_exists, read_or_empty, remove_own, replace_partitions, write_marker


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class PartitionUpsert:
    """``foreachBatch`` sink: upsert rows by key into a partitioned Parquet table.

    Each batch carries the complete current values of the keys it changed.  For
    the partitions it touches, the table's rows with other keys are kept and
    the changed keys are replaced.  Rows are never deleted (a dynamic overwrite
    cannot empty a partition), so a report that drops members stores a flag or
    the values it is derived from instead.

    The merged partitions are first staged under ``staging/<batch id>`` and marked
    complete, then swapped in.  A swap removes old partitions before the new ones
    are in place.  So a batch that is replayed after a stop in between takes its
    rows from the complete staged copy, not from the table.
    """

    def __init__(self, target: str, schema: T.StructType, keys: Sequence[str], partition_col: str,
                 staging: str):
        self.target = target
        self.schema = schema
        self.keys = list(keys)
        self.partition_col = partition_col
        self.staging = staging.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{self.staging}/{batch_id}"
        complete = f"{staged}/_COMPLETE"
        resumed = path_exists(spark, complete)
        if resumed:
            # The rows are staged already, but the stream's state is only saved where the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
        elif self._stage(batch, staged):
            write_marker(spark, complete)
        else:
            return
        replace_partitions(spark.read.schema(self.schema).parquet(staged), self.target, self.partition_col, self.keys)
        if not resumed:
            # The marker goes first: a copy that is only half removed must not count as complete.
            remove_own(spark, complete)
            remove_own(spark, staged)

    def _stage(self, batch: DataFrame, path: str) -> bool:
        """Write the merged partitions that the batch touches; False if it has no rows."""
        # The batch is read several times below; keep it rather than recompute it.
        updates = batch.select(*self.schema.fieldNames()).persist()
        try:
            # The partition values a batch touches (days, buckets) are few, so one
            # partially aggregated set is all that reaches the driver.
            touched = updates.agg(F.collect_set(self.partition_col)).first()[0]
            if not touched:
                return False
            existing = read_or_empty(batch.sparkSession, self.target, self.schema).where(
                F.col(self.partition_col).isin(touched)
            )
            unchanged = existing.join(updates, _key_match(existing, updates, self.keys), "left_anti")
            unchanged.unionByName(updates).write.mode("overwrite").parquet(path)
            return True
        finally:
            updates.unpersist()


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key's rows, the one of the latest batch."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*[c for c in rows.columns if c != "batch"])


class ChangeLog:
    """``foreachBatch`` sink: every batch adds the rows it changed, and reading puts them together.

    A batch's rows go to a folder of its own, ``changes/batch=<id>``, so it writes in
    proportion to what it changed, and a batch that is replayed after a stop replaces its own
    rows only.  ``combine`` turns the rows of several batches, told apart by the column
    ``batch``, into the table's current rows.  Every ``compact_every`` batches the combined
    table is written to ``whole/batch=<id>``; readers start from the latest of these and skip
    what it covers.  Covered folders of this run are removed one compaction later, when no
    reader should need them; those of earlier runs may be deleted by hand.
    """

    def __init__(self, target: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame], compact_every: int = 20):
        self.target = target.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.compact_every = compact_every
        self.written: list[str] = []
        self.covered: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._write(batch.select(*self.schema.fieldNames()), f"{self.target}/changes/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self._write(self.read(spark, before=batch_id), f"{self.target}/whole/batch={batch_id}")
            for path in self.covered:
                remove_own(spark, path)
            self.covered, self.written = self.written[:-1], self.written[-1:]

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        if path not in self.written:
            self.written.append(path)

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """Batches whose rows are written completely."""
        folder = f"{self.target}/{kind}"
        found = [name for name in names_in(spark, folder) if name.startswith("batch=")]
        return sorted(int(name[6:]) for name in found if path_exists(spark, f"{folder}/{name}/_SUCCESS"))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table's current rows; with ``before``, without starting from that batch's own compaction."""
        whole = [b for b in self._batches(spark, "whole") if before is None or b < before][-1:]
        changes = [b for b in self._batches(spark, "changes") if not whole or b > whole[0]]
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        parts = [
            spark.read.schema(schema).option("basePath", f"{self.target}/{kind}").parquet(*[f"{self.target}/{kind}/batch={b}" for b in batches])
            for kind, batches in (("whole", whole), ("changes", changes)) if batches
        ]
        return self.combine(reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
