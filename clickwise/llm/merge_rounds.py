"""Byte-level BPE encoding and decoding of many words at once, in rounds of merges.

The symbols of all distinct words of a block of texts lie in one flat array.  A round
looks up the rank of every adjacent pair by binary search over the vocabulary's sorted
pair keys, finds each word's lowest rank and merges that pair wherever it occurs in the
word.  Words without a pair to merge leave the array, so rounds get shorter.  Words met
in earlier blocks are looked up instead, by the same kind of search.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.pretokens import stretches
from clickwise.llm.tables import new_columns, read_corpus_table, tokenizer_file, whole_text
from clickwise.llm.token_counts import byte_symbols
from clickwise.llm.workers import held

#: Rank of a pair that the vocabulary doesn't merge.
NEVER = np.iinfo(np.int64).max
#: Characters that are encoded together; bounds the memory that a worker needs.
BLOCK = 1 << 19
#: Longest word, in bytes, that is compared with other words.
KEY_BYTES = 15
#: Ids of words that a worker remembers; beyond that it starts afresh.
REMEMBERED = 2_000_000
SPACE, LETTER, NUMBER = 1, 2, 3


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For every code point whether it is white space, a letter, a number or (0) anything else."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0xFFFD  # surrogates don't occur in texts
    every = points.tobytes().decode("utf-32-le")
    classes = np.zeros(len(points), np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            classes[run.start():run.end()] = kind
    return classes


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of several texts that start at ``firsts``.

    Pieces are those of the published split pattern: runs of letters, of numbers or of
    other visible characters, each with one space before it; English contractions; and
    white space, whose last character stays apart if something visible follows.
    """
    n = len(points)
    kinds = character_classes()[points]
    first = np.zeros(n + 2, bool)
    first[firsts] = True
    first[n:] = True
    starts = first[:n].copy()
    starts[1:] |= (kinds[1:] != kinds[:-1]) & (points[:-1] != 32)
    starts[:-1] |= (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:n]
    quotes = np.flatnonzero((points == 39) & starts)
    quotes = quotes[~first[quotes + 1]]
    one = points[quotes + 1]
    longer = ~first[quotes + 2]
    two = np.where(longer, points[np.minimum(quotes + 2, n - 1)], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for found, length in ((quotes[short], 2), (quotes[long], 3)):
        starts[found + 1] = False
        after = found + length
        after = after[~first[after]]
        starts[after] = True
    return np.flatnonzero(starts)


class MergeRounds:
    """Encodes and decodes texts under the merges of a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.byte_ids = np.array([ids[s] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_strings = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        values = {symbol: byte for byte, symbol in enumerate(symbols)}
        tokens = [b""] * (max([self.size - 1, *self.special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(map(values.__getitem__, token)) if i not in self.special.values() else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Drop the ids of words met so far."""
        self.known = np.zeros((0, 3), np.uint64)  # sorted by the first of a word's three keys
        self.known_ids, self.known_begins, self.known_counts = (np.zeros(0, np.int64) for _ in range(3))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, by binary search over the sorted pair keys."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NEVER)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and their number for words given by their symbols, one word after the other."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(starts, append=len(word))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            going = least < NEVER
            if not going.all():
                done.append((word[~going], symbols[~going]))
                symbols, word, rank, least = symbols[going], word[going], rank[going], least[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == least)
            # Of overlapping pairs (a run of one symbol) the leftmost, third, fifth... merge.
            run = np.concatenate([[True], np.diff(at) > 1])
            if not run.all():
                offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
                at = at[offset % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = NEVER
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, np.zeros(len(lengths), np.int64)
        words, ids = (np.concatenate(parts) for parts in zip(*done))
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))

    def ids_of_words(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where in an array of ids those of each distinct word begin, and how many there are.

        The first words have ``keys``, in ascending order; they are remembered.
        """
        begins, counts = np.zeros((2, len(starts)), np.int64)
        new = np.ones(len(starts), bool)
        at = np.searchsorted(self.known[:, 0], keys[:, 0])
        old = np.flatnonzero(at < len(self.known))
        old = old[(self.known[at[old]] == keys[old]).all(axis=1)]
        new[old] = False
        begins[old], counts[old] = self.known_begins[at[old]], self.known_counts[at[old]]
        ids, counts[new] = self.merge(self.byte_ids[data[ragged(starts[new], lengths[new])]], lengths[new])
        begins[new] = len(self.known_ids) + np.cumsum(counts[new]) - counts[new]
        ids = np.concatenate([self.known_ids, ids])
        if len(ids) > REMEMBERED:
            self.forget()
        else:
            fresh = np.flatnonzero(new[:len(keys)])
            place = np.searchsorted(self.known[:, 0], keys[fresh, 0])
            self.known = np.insert(self.known, place, keys[fresh], axis=0)
            self.known_begins = np.insert(self.known_begins, place, begins[fresh])
            self.known_counts = np.insert(self.known_counts, place, counts[fresh])
            self.known_ids = ids
        return ids, begins, counts

    def encode_block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for texts without special tokens, all in one flat array."""
        text = "".join(texts)
        if not text:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        data = np.frombuffer(text.encode(), np.uint8)
        sizes = np.array([len(t) for t in texts])
        firsts = np.cumsum(sizes) - sizes
        starts = piece_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32), firsts[sizes > 0])
        owner = np.searchsorted(firsts[sizes > 0], starts, "right") - 1
        starts = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        lengths = np.diff(starts, append=len(data))
        first, same, keys = distinct_pieces(data, starts, lengths)
        ids, begins, counts = self.ids_of_words(data, starts[first], lengths[first], keys)
        totals = np.zeros(len(texts), np.int64)
        totals[sizes > 0] = np.bincount(owner, counts[same], minlength=int((sizes > 0).sum())).astype(np.int64)
        return ids[ragged(begins[same], counts[same])], totals

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each whole text; a special token's string in a text is that token."""
        parts: list[str] = []
        ends: list[int | None] = []  # after each part: a special token, None for a text's end, -1 for neither
        size = 0
        left: list[np.ndarray] = []

        def flush():
            ids, counts = self.encode_block(parts)
            for end, part in zip(ends, np.split(ids, np.cumsum(counts)[:-1])):
                left.append(part)
                if end is None:
                    yield np.concatenate(left)
                    left.clear()
                elif end >= 0:
                    left.append(np.array([end]))
            parts.clear()
            ends.clear()

        for text in texts:
            found = self.special_strings.findall(text) if self.special_strings else []
            for i, plain in enumerate(self.special_strings.split(text) if found else [text]):
                for stretch in stretches(plain, BLOCK):
                    parts.append(stretch)
                    ends.append(-1)
                    size += len(stretch)
                    if size >= BLOCK:
                        yield from flush()
                        size = 0
                parts.append("")
                ends.append(self.special[found[i]] if i < len(found) else None)
        if parts:
            yield from flush()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that form no character become U+FFFD."""
        lengths = self.token_lengths[ids]
        return self.token_bytes[ragged(self.token_starts[ids], lengths)].tobytes().decode("utf-8", "replace")


def distinct_pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One representative of each group of equal pieces, every piece's group, and the keys of the first groups.

    Pieces are compared as numbers: the bytes of a short one and its length fill two keys,
    and a mix of both comes before them to sort by.  Long pieces are rare and form groups
    of their own, without keys.
    """
    short = np.flatnonzero(lengths <= KEY_BYTES)
    padded = np.concatenate([data, np.zeros(KEY_BYTES + 1, np.uint8)])
    text = np.lib.stride_tricks.sliding_window_view(padded, KEY_BYTES + 1)[starts[short]]
    text *= np.arange(KEY_BYTES + 1) < lengths[short, None]
    text[:, KEY_BYTES] = lengths[short]
    low, high = text.view(np.uint64).T
    mixed = low * np.uint64(0x9E3779B97F4A7C15) ^ (high + (low >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed, first, group = np.unique(mixed, return_index=True, return_inverse=True)
    alone = (low != low[first][group]) | (high != high[first][group])  # another piece with the same mix
    same = np.empty(len(starts), np.int64)
    same[short] = group
    own = np.concatenate([np.flatnonzero(lengths > KEY_BYTES), short[alone]])
    same[own] = len(first) + np.arange(len(own))
    return np.concatenate([short[first], own]), same, np.stack([mixed, low[first], high[first]], axis=1)


def _rounds(vocabulary: bytes) -> MergeRounds:
    return held(("merges", vocabulary), lambda: MergeRounds(vocabulary))


def _lists(arrays: Iterable[np.ndarray]) -> pa.Array:
    arrays = [a.astype(np.int32) for a in arrays]
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], pa.int32()))


def _texts(rounds: MergeRounds, ids: pa.Array) -> pa.Array:
    return pa.array((rounds.decode(a.values.to_numpy()) if a.is_valid else "" for a in ids), pa.string())


def _vocabulary(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _added(docs: DataFrame, **columns: Column) -> DataFrame:
    new_columns(docs, *columns)
    return docs.withColumns(columns)


def with_merged_ids(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``; NULL and the empty text give an empty array.

    ``vocabulary_path`` is a byte-level BPE file of the ``tokenizers`` library on the
    machine that plans the job.  The string of a special token in a text is that token,
    as in the library.  All columns stay; a column named ``into`` is an error.  Nothing
    is shuffled.
    """
    vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rounds = _rounds(vocabulary.value)
        for texts in batches:
            yield _lists(rounds.encode(text.as_py() for text in texts))

    return _added(docs, **{into: encode(whole_text(text))})


def with_text_of_ids(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; NULL gives the empty text."""
    vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rounds = _rounds(vocabulary.value)
        for arrays in batches:
            yield _texts(rounds, arrays)

    return _added(docs, **{into: decode(F.col(ids))})


def with_merge_round_trip(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the text that those ids stand for, in one pass by one set of workers."""
    vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rounds = _rounds(vocabulary.value)
        for texts in batches:
            ids = _lists(rounds.encode(text.as_py() for text in texts))
            yield pa.StructArray.from_arrays([ids, _texts(rounds, ids)], ["token_ids", "decoded"])

    trip = _added(docs, _round_trip=both(whole_text(text)))
    return _added(trip, token_ids=F.col("_round_trip.token_ids"), decoded=F.col("_round_trip.decoded")).drop("_round_trip")


def document_merge_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids (decimal, commas between) and of the decoded text."""
    path = vocabulary_path or tokenizer_file("byte_bpe_50k.json")
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_merge_round_trip(docs, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
