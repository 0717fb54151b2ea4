"""Batched merge rounds against the tokenizers library, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from clickwise.llm import merge_rounds
from clickwise.llm.merge_rounds import MergeRounds, with_merge_round_trip, with_merged_ids, with_text_of_ids

JSON = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(JSON)


@pytest.fixture()
def rounds():
    return MergeRounds(open(JSON, "rb").read())


def made_up_texts():
    draw = random.Random(5)
    alphabets = ["aehtnoi rs", "abe  '\n\t\x1c éß中🙂½,.!?-_012'", "'srevlltdm  x", "' \n 　a1.s\x85\x1f"]
    for i in range(3000):
        yield "".join(draw.choice(alphabets[i % 4]) for _ in range(draw.randint(0, 40)))
    for _ in range(1000):
        yield "".join(chr(c) for c in (draw.randrange(0x20000) for _ in range(20)) if not 0xD800 <= c < 0xE000)
    yield from ("aab" * 400, "-" * 333, " " * 99, "x<|endoftext|>y", "<|endoftext|>", "<|endoftext|><|endoftext|> a", "", "a\0\0b \0", "word " * 9000)


def assert_equal(rounds, theirs):
    texts = list(made_up_texts())
    found = list(rounds.encode(texts))
    assert len(found) == len(texts)
    for text, ids in zip(texts, found):
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, repr(text)
        assert rounds.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


def test_ids_and_text_equal_the_library(rounds, theirs):
    assert_equal(rounds, theirs)


def test_blocks_and_memory_do_not_matter(rounds, theirs, monkeypatch):
    monkeypatch.setattr(merge_rounds, "BLOCK", 500)
    monkeypatch.setattr(merge_rounds, "REMEMBERED", 300)
    assert_equal(rounds, theirs)


def test_ids_that_split_a_character_decode_like_the_library(rounds, theirs):
    ids = theirs.encode("中🙂é", add_special_tokens=False).ids
    for some in (ids[:1], ids[1:], ids[::2]):
        assert rounds.decode(some) == theirs.decode(some, skip_special_tokens=False)


def test_odd_rows(odd_docs, no_docs):
    rows = with_text_of_ids(with_merged_ids(odd_docs, JSON), JSON).collect()
    assert len(rows) == 10 and all(row.decoded == (row.text or "") for row in rows)
    assert sorted(map(str, with_merge_round_trip(odd_docs, JSON).collect())) == sorted(map(str, rows))
    assert with_merged_ids(no_docs, JSON).count() == 0
    with pytest.raises(ValueError, match="source"):
        with_merged_ids(odd_docs, JSON, into="source")
