"""Held-out accuracy of the quality classifier on texts of two made-up kinds."""

import os
import random
import zlib

from themescope.llm.classifier import quality_scores


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    good, bad = [f"calm{k}" for k in range(40)], [f"spam{k}" for k in range(40)]
    rows = []
    for i in range(400):
        label = int(i % 4 > 0)
        words = rng.choices(good if label else bad, k=rng.randint(5, 60)) + rng.choices(good, k=5)
        rows.append((i, " ".join(words), label, "x"))
    docs = spark.createDataFrame([(i, t, 0.0, s) for i, t, _, s in rows], "doc_id long, text string, score double, label string")
    labels = spark.createDataFrame([(i, q, "x") for i, _, q, _ in rows], "doc_id long, quality int, text string")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 400
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r.predicted == rows[r.doc_id][2] for r in held)
    assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in got)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "a " * 100_000), (5, "a"), (5, "a")], "doc_id long, text string")
    nothing = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, nothing).collect()} == {0.5}
    assert quality_scores(docs.limit(0), nothing).count() == 0


def test_held_out_accuracy_on_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9
