"""Token counts by byte-pair merging, without producing the tokens.

Each piece of a text starts as one symbol per byte, kept in a linked list.  A heap
holds the adjacent pairs that the vocabulary can merge, lowest rank first; popping it
until it is empty performs every merge, and the count is symbols minus merges.  That
takes O(n log n) time for a piece of n bytes, so even a text without any white space
is safe.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.pretokens import PIECES, PieceCache, stretches, words
from clickwise.llm.tables import read_corpus_table, tokenizer_file, whole_text


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in the vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes take U+0100 and up in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts under the merges of a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.counts = PieceCache(self.count_piece, 80_000)
        self.word_counts = PieceCache(lambda word: self.count_pieces(" " + word))

    def count_piece(self, piece: str) -> int:
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            merges += 1
            if k < n:
                before[k] = i
                if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (new, h))
        return n - merges

    def count_pieces(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, PIECES.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string inside it counts as one token."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            for first, rest in map(words, stretches(part)):
                total += self.count_pieces(first) + sum(map(self.word_counts.__getitem__, rest))
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def with_token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; NULL and the empty text have none.

    ``vocabulary_path`` is a byte-level BPE file of the ``tokenizers`` library on the
    machine that plans the job; its bytes travel to the executors.  Rows stay where
    they are: nothing is shuffled.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary.value)
        for texts in batches:
            yield pa.array((counter.count(text.as_py()) for text in texts), pa.int64())

    return docs.withColumn(into, tokens(whole_text(text)))


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary_path = vocabulary_path or tokenizer_file("byte_bpe_50k.json")
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, vocabulary_path).select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
