"""The whole pipeline over a small corpus made up for the test, with one case for every stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from airlake.llm import pieces

rng = random.Random(11)
WORDS = ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 9))) for _ in range(400)]
INSULTS = ["grobnik", "snarvel", "plodwik"]  # invented words that stand for insults


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def rude(n):
    return " ".join(rng.choice(INSULTS) if i % 5 == 0 else word for i, word in enumerate(prose(n).split()))


def test_every_stage_takes_effect(spark, tmp_path):
    item, shared = prose(30), prose(70)
    groups = {
        "clean": [prose(100) for _ in range(60)],
        "toxic": [rude(100) for _ in range(20)],
        "sharing": [f"{prose(60)} {shared} {prose(60)}" for _ in range(2)],
        "leaked": [f"{prose(50)} {item} {prose(50)}"],
        "odd": [None, ""],
    }
    groups["copy"] = groups["clean"][:1]
    rows, ids = [], {}
    for name, texts in groups.items():
        ids[name] = list(range(len(rows), len(rows) + len(texts)))
        rows += [(i, text, "en", "test", len(text or "")) for i, text in zip(ids[name], texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labelled = [(i, 1, 0) for i in ids["clean"][:40]] + [(i, 1, 1) for i in ids["toxic"][:15]]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    assert not kept.keys() & {*ids["toxic"], *ids["leaked"]}
    assert len(kept.keys() & {ids["clean"][0], *ids["copy"]}) == 1
    assert kept.keys() >= {*ids["clean"][1:], *ids["sharing"]}
    whole = pieces.encode(docs, pieces.default_vocabulary()).select("doc_id", "n_tokens")
    for r in whole.where(F.col("doc_id").isin(ids["clean"][1:] + ids["sharing"])).collect():
        if r.doc_id in ids["sharing"]:
            assert kept[r.doc_id] < 0.8 * r.n_tokens
        else:
            assert kept[r.doc_id] == r.n_tokens
