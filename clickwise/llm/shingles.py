"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np

SHINGLE_WORDS = 5
_BLANK = re.compile(r"[ \t-\r]")
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over the range."""
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ numbers >> np.uint64(32)


#: A number for every byte; A-Z have those of a-z.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_BYTES[65:91] = _BYTES[97:123]
_IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


class Shingler:
    """Hashes every run of five words; words are split at ASCII white space, A-Z count as a-z."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.powers = self.inverse = np.empty(0, np.uint64)

    def _grow(self, length: int) -> None:
        """Have the powers of an odd base, and of its inverse modulo 2^64, up to ``length``."""
        for name, base in ("powers", int(_PRIME)), ("inverse", pow(int(_PRIME), -1, 1 << 64)):
            factors = np.full(max(length, 1 << 14), base, np.uint64)
            factors[0] = 1
            setattr(self, name, np.multiply.accumulate(factors))

    def word_hashes(self, text: str) -> np.ndarray:
        """One number per word, in order.  Long texts are cut at white space to bound memory.

        A word's number is a polynomial of its bytes.  Running sums over the whole text
        give those of all words at once.
        """
        found, start = [], 0
        while start < len(text):
            cut = _BLANK.search(text, start + (1 << 18)) if len(text) - start > 1 << 18 else None
            end = cut.start() if cut else len(text)
            data = np.frombuffer(text[start:end].encode("utf-8", "surrogatepass"), np.uint8)
            if len(data) >= len(self.powers):
                self._grow(len(data) + 1)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTES[data] * self.powers[:len(data)], out=sums[1:])
            blank = np.ones(len(data) + 2, bool)
            blank[1:-1] = _IS_BLANK[data]
            edges = np.flatnonzero(blank[1:] != blank[:-1])
            first, after = edges[::2], edges[1::2]
            found.append((sums[after] - sums[first]) * self.inverse[first])
            start = end
        return mixed(np.concatenate(found)) if found else np.empty(0, np.uint64)

    def sequence(self, text: str) -> np.ndarray:
        """The shingle that starts at each word; a shorter text is one shingle; one without words has none."""
        hashes = self.word_hashes(text)
        length = min(self.words, len(hashes))
        if not length:
            return hashes
        total = np.full(len(hashes) - length + 1, length, np.uint64)
        for i in range(length):
            total = total * _PRIME + hashes[i:len(hashes) - length + 1 + i]
        return mixed(total)

    def distinct(self, text: str) -> np.ndarray:
        """The set of shingles, sorted."""
        shingles = np.sort(self.sequence(text))
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])] if len(shingles) else shingles
