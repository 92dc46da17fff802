"""SentencePiece ids and texts against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from themescope.llm import sentence_pieces
from themescope.llm.sentence_pieces import decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(9)
    bits = ["the", "The", " ", "  ", "\n", "\t ", "12345", "aaaaaaa", "'s", "don't", "é", "e\u0301", "日本語", "😀", "\x85", "\xa0", "\u3000",
            "▁", "▁▁", "<s>", "<0x0A>", "</s>", "<unk>", "###", "!!", "\0", "ﬁ", "\ufffd", "\ufeff", ".com", "((", "𐍈"]
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 2, 5, 30, 200]))) for _ in range(400)]
    return [None, "", " ", "  ", "a" * 5001, " " * 3000, "ab" * 2000, "日" * 3000, *texts, *texts[:5]]


@pytest.mark.parametrize("remembered", [1_000_000, 20])
def test_ids_and_texts_equal_the_library(spark, path, monkeypatch, remembered):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_WORDS", remembered)
    library, texts = SentencePieceProcessor(model_file=path), made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    rows = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, path), path).collect()}
    want = {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {i: r.ids for i, r in rows.items()} == want
    assert {i: r.text for i, r in rows.items()} == {i: library.decode(x) for i, x in want.items()}


def test_any_ids_decode_as_in_the_library(path):
    library, pieces, rng = SentencePieceProcessor(model_file=path), sentence_pieces.read_pieces(path), random.Random(3)
    common = [0, 1, 2, 35, 162, 154, 168, 233, 243, 259, 260, 264, 28705]  # control ids, bytes and spaces
    for _ in range(5000):
        ids = [rng.choice([*common, rng.randrange(32_000)]) for _ in range(rng.randrange(7))]
        assert sentence_pieces.decode(pieces, np.array(ids, int)) == library.decode(ids), ids


def test_ids_that_differ_from_the_library_are_refused(path):
    pieces = sentence_pieces.read_pieces(path)
    pieces.ranks.pop("he")
    with pytest.raises(ValueError, match="differ from the sentencepiece library"):
        sentence_pieces.Encoder(pieces).encode(["the heron", "hello there"])


def test_no_documents(spark, path):
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "doc_id long, text string"), path), path).count() == 0
