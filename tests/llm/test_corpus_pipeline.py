"""The corpus pipeline and each of its stages on made-up documents."""

import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose (label 1), shouted adverts (label 0), near copies of prose and odd rows."""
    rng = random.Random(2)
    words = [a + b for a in "river stone table window garden morning letter".split() for b in ("", "s", "ing", "ly", "ed", "er")]
    prose = [" ".join(rng.choices(words, k=150)) + "." for _ in range(120)]
    junk = [" ".join(rng.choices(["BUY", "now!!!", "$$$", "click", "FREE", "%%", *words[:20]], k=150)) for _ in range(60)]
    copies = [f"{t} again" for t in prose[:20]] + prose[:5]
    texts = prose + junk + copies + [None, "", "too short"]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < 120), 0) for i in range(180)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    assert rows.columns == COLUMNS
    return {r.doc_id for r in rows.collect()}


def test_classifier_stage_drops_what_the_labels_call_poor(spark, docs, folder):
    kept = ids(corpus_pipeline.drop_low_scores(spark, docs, folder))
    assert kept >= set(range(120)) | set(range(180, 205)) and not kept & set(range(120, 180))


def test_rule_stage_drops_short_and_odd_documents(spark, docs, folder):
    prose = docs.where("doc_id < 120 or doc_id >= 180")
    assert ids(corpus_pipeline.drop_rule_breakers(spark, prose, folder)) == set(range(120)) | set(range(180, 205))


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark, docs, folder):
    assert ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == set(range(180)) | {205, 206, 207}


def test_all_stages_together(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(120))
    spans = sorted((p.sequence_id, p.offset, p.offset + p.size, p.sequence_length) for p in pieces)
    assert all(end <= length for *_, end, length in spans)
    assert all(b[0] != a[0] or b[1] >= a[2] for a, b in zip(spans, spans[1:], strict=False))
