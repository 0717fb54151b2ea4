"""Divergence of sources against comparing every pair over every word, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clickwise.llm import source_divergence as module
from clickwise.llm.source_divergence import source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def by_brute_force(rows, least, top):
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        sources = [s for found_lang, s in uses if found_lang == lang]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][w] - own[o][w]) for w in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[w] - own[s][w], w.encode()) for w in kept if uses[lang, s][w] and own[s][w] > whole[w])
            for part, ranked in (("pair", pairs), ("term", terms[:top])):
                found |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return found


def made_up_docs():
    draw = random.Random(7)
    words = ["".join(draw.choice("aBcdéЖ") for _ in range(draw.randint(1, 3))) for _ in range(150)]
    for i in range(600):
        source = draw.choice(["hot", "hot", "hot", "b", "Ü", "", None, "c"])
        text = draw.choice([" ", "1", "-\0"]).join(draw.choice(words[:20 + 9 * len(source or "")]) for _ in range(draw.randint(0, 30)))
        yield (text, draw.choice(["x", "y", None]), source)
    yield from ((None, "x", "mute"), ("", "silent", "a"), ("once only", "silent", "b"), ("aB " * 5000, "y", "long"))


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    """Small limits make tasks hand on their counts and sums many times."""
    if small:
        for name in ("HELD_TERMS", "STRETCH", "HELD_CELLS", "VISITED"):
            monkeypatch.setattr(module, name, 10)
    rows = list(made_up_docs())
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = source_divergence(docs.repartition(3), least_docs=8, top_terms=12).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == by_brute_force(rows, 8, 12)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np

    total, n = 7 * 10**14 + 3, np.array([0, 12345678901234, 7 * 10**14 - 9])
    peers = module.Peers({"a": 0}, np.array([total]), np.array([0]))
    assert peers.shares(np.zeros(3, int), n).tolist() == [1 + 10**9 * (int(x) + 5) // total for x in n]
