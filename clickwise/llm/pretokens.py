"""Splitting text into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

from collections.abc import Iterator

import regex

#: The split pattern published with the 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = regex.compile(SPLIT_PATTERN)
_CUT = regex.compile(r"(?<=\S)(?=\s)")


def stretches(text: str, length: int = 1 << 20) -> Iterator[str]:
    """Cut a long text into stretches that split into the same pieces as the whole.

    No piece runs from a visible character into white space, so a cut between the
    two is safe.  It bounds the memory that a very long text needs.
    """
    start = 0
    while len(text) - start > length:
        cut = _CUT.search(text, start + length)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


_BLANKS = regex.compile(r"\s ")


def words(stretch: str) -> tuple[str, list[str]]:
    """A first part and words, each of which had one space before it, that split on
    their own into the same pieces as the whole.  Where white space comes before a
    space, pieces can run across it, and the first part is the whole."""
    if _BLANKS.search(stretch):
        return stretch, []
    first, *rest = stretch.split(" ")
    return first, rest


class PieceCache(dict):
    """Results by piece, computed on first use, in bounded memory.

    Once it holds ``limit`` pieces it starts afresh but keeps the last generation at
    hand: pieces that come again move over, those that never do are forgotten.  Long
    pieces are not kept.
    """

    def __init__(self, compute, limit: int = 150_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, piece):
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
            if len(piece) > self.longest:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value
