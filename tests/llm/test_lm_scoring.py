"""Cross-entropy differences against models counted anew without the scored document, on made-up texts."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwise.llm.lm_scoring import ORDER, SMOOTHING, TOGETHER, _in_groups, fit_models, with_losses


def grams(text):
    padded = "\n" * (ORDER - 1) + text
    return [padded[i:i + ORDER] for i in range(len(text))]


def made_up_texts(n):
    draw = random.Random(4)
    return ["".join(draw.choice("abcde é") for _ in range(draw.randint(0, 120))) for _ in range(n)]


def test_losses_equal_brute_force(spark):
    texts = made_up_texts(40)
    kinds = [i % 3 == 0 if i < 30 else None for i in range(40)]  # the last ten train no model
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(zip(texts, kinds))], "doc_id int, text string, good boolean")
    models = fit_models(docs.where("good is not null"), F.col("good"))
    found = {r.doc_id: r for r in with_losses(docs, models, F.col("good")).collect()}
    counts = {good: Counter(g for t, k in zip(texts, kinds) if k == good for g in grams(t)) for good in (False, True)}
    sizes = {good: sum(c.values()) for good, c in counts.items()}
    for i, (text, kind) in enumerate(zip(texts, kinds)):
        if not text:
            assert found[i].score == 0 and found[i].n_tokens == 0
            continue
        for good, name in ((False, "background_loss"), (True, "target_loss")):
            seen = counts[good] - Counter(grams(text)) if kind is good else counts[good]
            before = Counter()
            for gram, n in seen.items():
                before[gram[:-1]] += n
            scale = min(sizes.values()) / sizes[good]
            loss = sum(math.log(before[g[:-1]] * scale + SMOOTHING[1]) - math.log(seen[g] * scale + SMOOTHING[0]) for g in grams(text))
            assert found[i][name] == pytest.approx(loss / len(text))


def test_random_labels_say_nothing(spark):
    """Labels dealt out at random must not show in the scores of the documents that carry them."""
    draw = random.Random(9)
    words = ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    rows = [(" ".join(draw.choice(words) for _ in range(60)), draw.random() < 0.5) for _ in range(600)]
    docs = spark.createDataFrame(rows, "text string, good boolean")
    scored = with_losses(docs, fit_models(docs, F.col("good")), F.col("good")).collect()
    right = sum((r.score < 0) == r.good for r in scored) / len(scored)
    assert 0.35 < right < 0.6


def test_short_texts_look_up_their_grams_together():
    """Groups are bounded by the bytes of their texts, not by the number of documents."""
    texts = ["é" * 50] * 3000 + [None] + ["x" * (TOGETHER // 2 + 1)] * 4
    batches = [pa.RecordBatch.from_arrays([pa.array(part)], ["text"]) for part in (texts[:1000], texts[1000:])]
    groups = [g for batch in _in_groups(iter(batches), "text", 3) for g in batch.column("_group").to_pylist()]
    assert set(groups[:3001]) == {3 << 32} and groups == sorted(groups)
    assert max(Counter(groups[3001:]).values()) <= 2
