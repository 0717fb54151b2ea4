"""Exact de-duplication by Grace hashing on the complete text.

Copies are first merged inside each input partition, so a text that makes up a third
of a corpus reaches the shuffle once per partition.  Partial groups then meet by hash
of their text.  In both steps a task keeps one open-addressing table; texts that no
longer fit are partitioned by further bits of their hash into spill files, and each
file is handled the same way.  Two rows are copies only if their whole texts are equal.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.tables import new_columns, read_corpus_table, whole_text
from clickwise.llm.workers import release

FAN_OUT_BITS = 4


class ContentTable:
    """Groups of equal texts in an open-addressing table with linear probing."""

    def __init__(self):
        self.slots: list[int] = [-1] * 1024
        self.groups: list[dict] = []

    def find(self, group: dict, text: str) -> int:
        """The slot that holds this text's group, or the free slot where it would go."""
        mask = len(self.slots) - 1
        slot = group["hash"] & mask
        while (at := self.slots[slot]) >= 0:
            held = self.groups[at]
            if held["hash"] == group["hash"] and (held["record"][text] or "") == (group["record"][text] or ""):
                return slot
            slot = (slot + 1) & mask
        return slot

    def put(self, slot: int, group: dict, text: str) -> None:
        self.slots[slot] = len(self.groups)
        self.groups.append(group)
        if 2 * len(self.groups) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for at, held in enumerate(self.groups):
                self.slots[self.find(held, text)] = at


def _precedence(record: dict, order: str) -> tuple:
    """Sorts records so that the one to keep is the largest; NULL comes first."""
    return record[order] is not None, record[order]


def merge_equal(groups: Iterable[dict], text: str, order: str, memory: int, level: int = 0) -> Iterator[dict]:
    """One group per distinct text, with the record to keep and the number of copies.

    ``memory`` bounds the bytes of text in the table.  Once it is full, texts that are in
    it still merge there; others go to spill files, which vanish when they are closed.
    """
    table, held, files = ContentTable(), 0, None
    for group in groups:
        slot = table.find(group, text)
        if (at := table.slots[slot]) >= 0:
            mine = table.groups[at]
            copies = mine["copies"] + group["copies"]
            a, b = _precedence(mine["record"], order), _precedence(group["record"], order)
            if b > a or b == a and repr(group["record"]) > repr(mine["record"]):
                mine["record"] = group["record"]
            mine["copies"] = copies
        elif held < memory:
            held += 4 * len(group["record"][text] or "") + 500
            table.put(slot, group, text)
        else:
            files = files or [tempfile.TemporaryFile() for _ in range(1 << FAN_OUT_BITS)]
            pickle.dump(group, files[group["hash"] >> (10 + FAN_OUT_BITS * level) & (1 << FAN_OUT_BITS) - 1])
    yield from table.groups
    del table
    for file in files or ():
        with file:
            file.seek(0)
            yield from merge_equal(_spilled(file), text, order, memory, (level + 1) % 12)


def _spilled(file) -> Iterator[dict]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def distinct_documents(
    docs: DataFrame, text: str = "text", order: str = "doc_id", copies: str = "copies", memory: int = 64 << 20
) -> DataFrame:
    """One row for each distinct text: the copy with the largest ``order`` value, whole, and the number of copies.

    NULL counts as the empty text.  Rows with a NULL ``order`` value stay only if no copy
    has one; of rows equal in it the choice is fixed by their other columns, so rows that
    are repeated in full leave one.  An empty table gives an empty result.
    """
    new_columns(docs, copies)
    groups = docs.select(
        F.xxhash64(whole_text(text)).alias("hash"), F.lit(1).cast("long").alias("copies"), F.struct("*").alias("record")
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        schema, ready, size = None, [], 0
        first = next(batches, None)
        if first is None:
            return
        schema = first.schema

        def rows() -> Iterator[dict]:
            for batch in (b for some in ([first], batches) for b in some):
                for start in range(0, batch.num_rows, 256):
                    yield from batch.slice(start, 256).to_pylist()

        for group in merge_equal(rows(), text, order, memory):
            ready.append(group)
            size += len(group["record"][text] or "")
            if size > 4 << 20 or len(ready) >= 10_000:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    in_place = groups.mapInArrow(merge, groups.schema)
    merged = in_place.repartition("hash").mapInArrow(merge, groups.schema)
    return merged.select("record.*", F.col("copies").alias(copies))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of equal texts: the id that stays, the group's size and the text's SHA-256.

    The groups hold one row per distinct text.  They meet the documents again in a join on
    the digest, whose hot groups adaptive execution can split.
    """
    docs = docs.select("doc_id", "text")
    groups = distinct_documents(docs).select(
        F.sha2(whole_text(), 256).alias("text_sha256"),
        F.col("doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    labelled = docs.select("doc_id", F.sha2(whole_text(), 256).alias("text_sha256"))
    return labelled.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents of a folder of tables."""
    return copy_groups(read_corpus_table(spark, tables_dir, "documents"))
