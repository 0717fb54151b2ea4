"""Corpus operators against brute force, on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm.content_dedup import copy_groups, distinct_documents, merge_equal
from clickwise.llm.lm_scoring import fit_models, with_losses
from clickwise.llm.mixing import mixed_documents, with_draws
from clickwise.llm.near_duplicates import _met_before, similar_documents
from clickwise.llm.sharding import interleaved_shards
from clickwise.llm.shingles import Shingler
from clickwise.llm.toxicity import ToxicityModel, fit_toxicity, maximal_segments, with_toxicity
from clickwise.llm.vector_join import linked_vectors


def words(draw, n, letters="abcdefghij"):
    return ["".join(draw.choice(letters) for _ in range(5)) for _ in range(n)]


def test_copies_spill_and_merge():
    draw = random.Random(1)
    groups = [{"hash": hash(t) & (1 << 60) - 1, "copies": 1, "record": {"doc_id": i, "text": t}}
              for i, t in enumerate(str(draw.randint(0, 400)) for _ in range(3000))]
    last = {g["record"]["text"]: g["record"]["doc_id"] for g in groups}
    found = {g["record"]["text"]: (g["record"]["doc_id"], g["copies"]) for g in merge_equal(map(dict, groups), "text", "doc_id", 5000)}
    assert found == {t: (last[t], n) for t, n in Counter(g["record"]["text"] for g in groups).items()}


def test_copy_groups_of_odd_rows(odd_docs, no_docs):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in copy_groups(odd_docs).collect()}
    assert {(1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)} <= found
    assert distinct_documents(odd_docs).count() == 7 and copy_groups(no_docs).count() == 0


def test_shards_hold_the_mixture(spark, odd_docs, no_docs):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, "b").alias("source"))
    found = interleaved_shards(rows, "source", ["id"], 7).toPandas()
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    hot = found[found.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 3
    assert interleaved_shards(odd_docs, "source", ["doc_id", "text"], 3).count() == 10
    assert interleaved_shards(no_docs, "source", ["doc_id", "text"], 3).count() == 0


def test_shards_refuse_clashing_columns(odd_docs):
    for name in ("shard", "_rank", "_part"):
        with pytest.raises(ValueError, match=name):
            interleaved_shards(odd_docs.withColumn(name, F.lit(1)), "source", ["doc_id"], 3)


def test_mixture_meets_its_targets(spark, odd_docs, no_docs):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), (F.col("id") % 4).cast("string"))).alias("source"))
    found = with_draws(rows).toPandas()
    found["taken"] = found["size"] * found.draws.map(len)
    sums = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1e-3 and (sums.target <= 2 * sums["size"] + 1e-6).all()
    assert ((sums.taken - sums.target).abs() <= 50).all() and found.draws.map(len).max() <= 2
    assert with_draws(odd_docs).count() == 10 and mixed_documents(no_docs).count() == 0
    assert mixed_documents(odd_docs).columns == odd_docs.columns


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs):
    draw, texts = random.Random(3), []
    for _ in range(12):
        base = words(draw, draw.choice([4, 30, 90]))
        for _ in range(8):
            texts.append(" ".join(draw.choice(words(draw, 1)) if draw.random() < 0.03 else w for w in base))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in range(len(texts))}
    odd = [tuple(r) for r in similar_documents(odd_docs).collect()]
    assert len(odd) == 10 and {(2, 3, 1), (3, 0, 3), (5, 0, 5)} <= set(odd)
    assert similar_documents(no_docs).count() == 0


def test_documents_meet_in_one_entry(spark):
    """Two made-up documents share 30 index entries, of which each has others too."""
    shared, firsts = range(100, 130), [sorted([*range(start, 130, 7), *range(100, 130)])[:8] for start in (90, 95)]
    rows = spark.createDataFrame([(entry, *firsts) for entry in shared], "entry_a long, first_a array<long>, first_b array<long>")
    assert [r.entry_a for r in rows.where(~_met_before()).collect()] == [100]
    apart = spark.createDataFrame([(5, [1, 5], [2, 5]), (9, [1], [2])], rows.schema)
    assert apart.where(~_met_before()).count() == 2


def test_maximal_segments():
    assert maximal_segments([(0, 4.0), (3, 5.0), (90, 1.0)], 1.0) == [(0, 3, 7.0), (90, 90, 1.0)]
    assert maximal_segments([], 1.0) == []


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    """Labels of made-up texts, some with one of two made-up insults a few times."""
    draw, rows = random.Random(6), []
    for i in range(600):
        text = words(draw, 60, "abcd")
        for _ in range(3 if i % 6 == 0 else 0):
            text.insert(draw.randint(0, 60), draw.choice(["zoggler", "zoggled", "vrumpish"]))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = with_toxicity(docs.where("doc_id >= 400"), model).toPandas()
    assert ((scored.toxicity >= 0.3) == (scored.toxic == 1)).mean() > 0.97
    assert with_toxicity(odd_docs, model).where("toxicity between 0 and 1").count() == 10
    assert fit_toxicity(no_docs, docs.select("doc_id", "toxic")).words == {} and isinstance(model, ToxicityModel)


def test_language_models_tell_domains_apart(spark, odd_docs, no_docs):
    draw = random.Random(7)
    docs = spark.createDataFrame([(i, " ".join(words(draw, 80, "abc" if i % 2 else "xyz"))) for i in range(80)], "doc_id long, text string")
    models = fit_models(docs.where("doc_id < 40"), F.col("doc_id") % 2 == 1)
    scored = with_losses(docs.where("doc_id >= 40"), models).collect()
    assert all((r.score < 0) == (r.doc_id % 2 == 1) for r in scored)
    assert with_losses(odd_docs, fit_models(no_docs, F.lit(True))).where("score is not null").count() == 10


def test_language_models_keep_unseen_grams_apart(spark):
    """A gram that no model has seen costs the same however many others there are."""
    draw = random.Random(17)
    docs = spark.createDataFrame([(i, "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(5000))) for i in range(200)], "doc_id long, text string")
    scored = with_losses(docs.where("doc_id >= 190"), fit_models(docs.where("doc_id < 190"), F.col("doc_id") % 2 == 1)).collect()
    assert len(scored) == 10 and all(abs(loss + np.log(0.01)) < 0.01 for r in scored for loss in (r.target_loss, r.background_loss))


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(20, 8))
    rows = [(i, (base[i % 20] + draw.normal(size=8) * 0.15).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, [0.0] * 8, 0), (302, None, 0), (303, [None] * 8, 1), (304, [float("nan")] * 8, 1), (305, rows[0][1], None)]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:301]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:301]])
    hits = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    least = np.arange(301)
    for _ in range(301):
        least = np.where(hits, least, 999).min(axis=1)
    assert [(found[i].n_links, found[i].component_id) for i in range(301)] == list(zip((hits.sum(axis=1) - 1).tolist(), least.tolist()))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(301, 306))


def test_equal_words_have_equal_hashes():
    shingler, known = Shingler(), {}
    for text in ["", " \t", "a", " A b\tc\x0bd\re ", "\u00e9 \u00dc  x\u00a0y z", "AB ab\nAb aB", "x" * 300_000 + " y " + "z " * 200_000]:
        words, hashes = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", text.encode())], shingler.word_hashes(text).tolist()
        assert len(words) == len(hashes)
        assert all(known.setdefault(word, number) == number for word, number in zip(words, hashes))
    assert len(set(known.values())) == len(known)
