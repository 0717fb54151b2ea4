import os
import random

import pytest

from clickwise.llm.bpe_codec import PrefixEncoding, Vocabulary, with_decoded_bytes, with_token_ids
from clickwise.llm.token_counts import MergeCounter, with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, RANKS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(open(RANKS, "rb").read())


def made_up_texts():
    draw = random.Random(1)
    for i in range(3000):
        letters = "aehtnoi rs" if i % 2 else "abe  '\n\t\x1c éß中🙂½,.!?-_012'"
        yield "".join(draw.choice(letters) for _ in range(draw.randint(0, 40)))
    yield from ("aab" * 400, "-" * 333, " " * 99, "x<|endoftext|>y")


def test_counts_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    counter, theirs = MergeCounter(open(JSON, "rb").read()), Tokenizer.from_file(JSON)
    for text in made_up_texts():
        assert counter.count(text) == len(theirs.encode(text, add_special_tokens=False).ids), repr(text)


def test_ids_equal_the_tiktoken_library(vocabulary):
    import tiktoken

    from clickwise.llm.pretokens import SPLIT_PATTERN

    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for text in made_up_texts():
        ids = memoryview(vocabulary.encode(text)).cast("i").tolist()
        assert ids == theirs.encode_ordinary(text), repr(text)
        assert vocabulary.decode(ids) == text.encode()


def test_appends_and_edits_equal_encoding_afresh(vocabulary):
    draw = random.Random(2)
    for _ in range(200):
        piece = PrefixEncoding(vocabulary, bytes(draw.choice(b"theanior") for _ in range(300)))
        piece.append(b"ingthe")
        start = draw.randint(0, 200)
        piece.replace(start, start + draw.randint(0, 9), bytes(draw.choice(b"theanior") for _ in range(draw.randint(0, 9))))
        assert piece.last == PrefixEncoding(vocabulary, piece.data).last


def test_odd_rows(odd_docs, no_docs):
    rows = with_token_counts(with_decoded_bytes(with_token_ids(odd_docs, RANKS), RANKS), JSON).collect()
    assert len(rows) == 10
    for row in rows:
        assert bytes(row.decoded).decode() == (row.text or "") and len(row.token_ids) == row.n_tokens
    assert with_token_ids(no_docs, RANKS).count() == 0
