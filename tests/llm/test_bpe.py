"""Encoding, decoding and counting against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from themescope.llm import bpe
from themescope.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(9)
    bits = ["the", "The", " ", "  ", "\n", "\n\n ", "\t", "12345", "aaaaaaa", "'s", "'ll", "don't", "é", "é", "日本語", "😀", "\x1c",
            "\x85", "\xa0", " ", "​", "<|endoftext|>", "<|endof", "###", "!!", "\0", "zzzz", "²", "\U000e0001", "ǅ"]
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 2, 5, 30, 200]))) for _ in range(300)]
    return [None, "", "a" * 5001, " " * 3000, "ab" * 2000, "\0special\0<|endoftext|>", *texts, *texts[:5]]


def test_ids_text_and_counts_equal_the_library(spark, path):
    library, texts = Tokenizer.from_file(path), made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, n_tokens string")
    docs = docs.repartition(4)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()}
    assert {i: r.ids for i, r in rows.items()} == want
    assert {i: r.text for i, r in rows.items()} == {i: library.decode(x, skip_special_tokens=False) for i, x in want.items()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, path).collect()}
    assert counts == {i: (len((texts[i] or "").encode()), len(x), len(x) > 512) for i, x in want.items()}


def test_forgetting_words_changes_nothing(path, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 20)
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    for text in made_up_texts()[2:]:
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_decoding_parts_of_characters(path):
    vocabulary, library = bpe.read_vocabulary(path), Tokenizer.from_file(path)
    ids = library.encode("日本 😀 é", add_special_tokens=False).ids
    for k in range(len(ids)):
        part = ids[k:] + ids[: k // 2]
        assert bpe.decode(vocabulary, bpe.np.array(part)) == library.decode(part, skip_special_tokens=False)


def test_no_documents(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_ids(bpe.encode_texts(empty, path), path).count() == 0
    assert token_counts(empty, path).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
