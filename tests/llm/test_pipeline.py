"""The corpus pipeline on made-up documents with odd rows, stage by stage."""

import random

import pytest

import corpus_pipeline as pipeline
from clickwise.llm.tables import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, _toxicity string, size int, text_key int, token_ids string"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Half of the labelled documents hold an invented slur; that must not make the others suspicious."""
    path = str(tmp_path_factory.mktemp("tables"))
    near = prose(1000).replace(prose(1000)[:5], "zzzzz", 1)
    texts = [prose(i) + (" grobnik you grobnik" if i % 2 else "") for i in range(200)]
    rows = [*enumerate(texts), (900, prose(1000)), (901, prose(1000)), (902, near), (903, prose(1001)), (903, near + " end"), (None, prose(1002)),
            (904, None), (905, ""), (906, "word " * 3000), (907, "z" * 5000), (908, "grobnik")]
    docs = [(i, text, "en", None if i is None else f"s{i % 3}", 0, 1, "x", 2, 3, "y") for i, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5000, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES:
        before, docs = docs, saved(stage(spark, docs, folder), "stage")
        assert docs.columns[:len(before.columns)] == before.columns
        kept[name] = sorted(((r.doc_id is None, r.doc_id or 0), r.text) for r in docs.collect())
    ids = {name: [key[1] for key, _ in rows] for name, rows in kept.items()}
    assert ids["toxicity"] == [*range(0, 200, 2), 900, 901, 902, 903, 903, 904, 905, 906, 907, 0]
    assert ids["exact copies"] == [*range(0, 200, 2), 901, 902, 903, 903, 905, 906, 907, 0]
    assert ids["near copies"] == [*range(0, 200, 2), 901, 903, 905, 906, 907, 0]
    assert (903, prose(1001)) in [(key[1], text) for key, text in kept["near copies"]]
    assert set(ids["source mixing"]) <= set(ids["near copies"]) and len(ids["source mixing"]) > len(ids["near copies"])
    assert ids["token ids"] == ids["source mixing"] and docs.columns[-1] == "_token_ids"


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
