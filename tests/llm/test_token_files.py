"""Token files read back against the tokenizers library, and packing round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from themescope.llm import simple8b, token_files
from themescope.llm.token_files import token_file_index, write_token_file


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700), st.integers(0, 2**64 - 1)), max_size=12))
def test_packing_round_trip(runs):
    values = np.array([v & ((1 << bits) - 1) for bits, n, v in runs for _ in range(n)], np.uint64)
    packed = simple8b.pack(values)
    assert (simple8b.unpack(packed) == values).all()


def test_small_values_share_words():
    assert len(simple8b.pack(np.ones(600, np.uint64)).words) == 10
    assert len(simple8b.pack(np.full(600, 40_000)).words) == 200
    assert len(simple8b.pack(np.zeros(1024)).words) == 9


@pytest.mark.parametrize("row_ids", [250_000, 50])
def test_file_equals_the_library(spark, tmp_path, monkeypatch, row_ids):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(5)
    bits = ["The", "Σας", " ", "\n", "\x1c", "\xa0", " ", "é", "é", "İ", "don't", "it'S", "42", "<|endoftext|>", "x" * 40, "日本", "!?", "\x85", "J\u030c", "j\u030c", "<\u0338", "AΣ", "a.'s", "x1.5", "\u2026.", "|"]
    texts = [None, "", "  ", "word " * 20_000, *("".join(rng.choices(bits, k=rng.choice([1, 5, 60]))) for _ in range(150))]
    texts += ["Some <|ENDOFTEXT|> Text", *texts[:6]]
    docs = spark.createDataFrame([(i * 7 - 30, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(4)
    monkeypatch.setattr(token_files, "ROW_IDS", row_ids)
    out = str(tmp_path / f"tokens-{row_ids}")
    write_token_file(docs, out, path)
    want, start = {}, 0
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want[i * 7 - 30] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_file_index(spark, out).collect()} == want


def test_no_documents(spark, tmp_path):
    out = str(tmp_path / "empty")
    write_token_file(spark.createDataFrame([], "doc_id long, text string"), out, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_file_index(spark, out).count() == 0
