"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

Every prefix of a piece has exactly one valid encoding, so one token number per
prefix - its last token - describes them all.  The last token of a prefix is the one
suffix token that is compatible with the last token of what precedes it.  An append
only adds entries, and an edit only recomputes entries until they agree again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.pretokens import PIECES, PieceCache, stretches, words
from clickwise.llm.tables import new_columns, read_corpus_table, tokenizer_file, whole_text
from clickwise.llm.workers import held

NEVER = 1 << 62


class Vocabulary:
    """Token bytes by rank, and which tokens may stand side by side."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.fits: dict[int, bool] = {}
        self.piece_ids = PieceCache(lambda piece: array("i", self.ids(piece.encode("utf-8", "surrogatepass"))).tobytes(), 150_000)
        self.word_ids = PieceCache(lambda word: self._packed(" " + word), 220_000)

    def split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None if merging never makes it.

        They are the only two neighbours that its bytes reach before the last merge:
        two tokens that are both reachable and compatible below the token's own rank.
        """
        if token not in self.halves:
            own, ranks = self.ranks[token], self.ranks
            self.halves[token] = next((
                (left, right) for cut in range(1, len(token))
                if ranks.get(left := token[:cut], own) < own and ranks.get(right := token[cut:], own) < own
                and self.reachable(left) and self.reachable(right) and self._apart(left, right, own)
            ), None)
        return self.halves[token]

    def reachable(self, token: bytes) -> bool:
        return len(token) == 1 or self.split(token) is not None

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that touch the token's left (0) or right (1) end while it is being
        built, each with the rank of the merge that ends it."""
        if (edge := self.edges.get((token, side))) is None:
            edge = [(token, NEVER)]
            if len(token) > 1:
                (inner, _), *rest = self._edge(self.split(token)[side], side)
                edge += [(inner, self.ranks[token]), *rest]
            self.edges[token, side] = edge
        return edge

    def _apart(self, left: bytes, right: bytes, before: int = NEVER) -> bool:
        """Whether no merge of rank below ``before`` joins the two across their border.

        A merge across the border happens if both its parts exist at its turn.  Of equal
        ranks the leftmost goes first: the left token's own merge wins a tie, the right
        token's loses it.
        """
        starts = self._edge(right, 0)
        for a, a_end in self._edge(left, 1):
            for b, b_end in starts:
                rank = self.ranks.get(a + b, NEVER)
                if rank < min(a_end, before) and rank <= b_end:
                    return False
        return True

    def compatible(self, pair: int) -> bool:
        """Whether two tokens, packed into one number, can be neighbours; remembered in bounded memory."""
        if len(self.fits) >= 300_000:
            self.fits.clear()
        fits = self.fits[pair] = self._apart(self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF])
        return fits

    @cached_property
    def tails(self) -> dict[bytes, int]:
        """Every end of a reachable token: the token's id if it is a token itself, else -1."""
        tails: dict[bytes, int] = {}
        for token, rank in self.ranks.items():
            if self.reachable(token):
                for start in range(1, len(token)):
                    tails.setdefault(token[start:], -1)
                tails[token] = rank
        return tails

    def extend(self, data: bytes, last: list[int]) -> Iterator[int]:
        """Append to ``last``, which has an entry for each shorter prefix, the last token of
        the next longer prefix of ``data``, one prefix at a time; yield the prefix's length."""
        tails, fits = self.tails, self.fits
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while (token := tails[data[start:end]]) < 0 or start and not (
                fits[key] if (key := last[start] << 32 | token) in fits else self.compatible(key)
            ):
                start -= 1
            last.append(token)
            yield end

    def ids(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else PrefixEncoding(self, piece).ids()

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, packed as 32-bit numbers."""
        packed = []
        for first, rest in map(words, stretches(text)):
            packed.append(self._packed(first))
            packed += map(self.word_ids.__getitem__, rest)
        return b"".join(packed)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """The encodings of all prefixes of one growing, editable piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        self.data += more
        for _ in self.vocabulary.extend(self.data, self.last):
            pass

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; return how many entries were recomputed.

        Behind the edit, an entry depends only on as many bytes and entries before it as
        the longest token has.  Once that many in a row come out as before, the rest holds.
        """
        rest, self.data = self.last[stop + 1:], self.data[:start] + new + self.data[stop:]
        del self.last[start + 1:]
        edited, same = start + len(new), 0
        for end in self.vocabulary.extend(self.data, self.last):
            if end > edited:
                same = same + 1 if self.last[end] == rest[end - edited - 1] else 0
                if same >= self.vocabulary.longest:
                    self.last += rest[end - edited:]
                    return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return found[::-1]


def _vocabulary(ranks_file: bytes) -> Vocabulary:
    return held(("ranks", ranks_file), lambda: Vocabulary(ranks_file))


def _shared(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _id_lists(packed: list[bytes]) -> pa.Array:
    """An array of lists from ids that are packed as 32-bit numbers."""
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)


def with_token_ids(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``; NULL and the empty text give an empty array.

    ``ranks_path`` is a ``.tiktoken`` rank file on the machine that plans the job.
    Strings of special tokens are ordinary text.  Nothing is shuffled.
    """
    new_columns(docs, into)
    ranks = _shared(docs.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for texts in batches:
            yield _id_lists([vocabulary.encode(text.as_py()) for text in texts])

    return docs.withColumn(into, encode(whole_text(text)))


def with_round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes that those ids decode to, in one pass over the texts."""
    new_columns(docs, "token_ids", "decoded", "_codec")
    ranks = _shared(docs.sparkSession, ranks_path)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for texts in batches:
            packed = [vocabulary.encode(text.as_py()) for text in texts]
            decoded = pa.array((vocabulary.decode(array("i", ids)) for ids in packed), pa.binary())
            yield pa.StructArray.from_arrays([_id_lists(packed), decoded], ["token_ids", "decoded"])

    return docs.withColumn("_codec", both(whole_text(text))).select(*docs.columns, "_codec.*")


def with_decoded_bytes(docs: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; NULL gives no bytes."""
    new_columns(docs, into)
    ranks = _shared(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for arrays in batches:
            found = (array.values.to_numpy().tolist() if array.is_valid else [] for array in arrays)
            yield pa.array(map(vocabulary.decode, found), pa.binary())

    return docs.withColumn(into, decode(F.col(ids)))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids (decimal, one space between) and of the decoded bytes."""
    return with_round_trip(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encoding_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document of a folder of tables."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return encoding_digests(docs, ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
