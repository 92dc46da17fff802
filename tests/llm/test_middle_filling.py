"""Fill-in-the-middle documents against a direct computation with a regular expression."""

import hashlib
import random
import re

import pytest

from themescope.llm import middle_filling
from themescope.llm.middle_filling import fill_in_middle, output_digests


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def directly(doc, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc, len(units), "plain", None, None, sha(text), sha(text))
    if h[3] % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc, len(units), form, len(prefix), len(middle), sha(output), sha(text))


def made_up_texts():
    rng = random.Random(4)
    bits = ["word", "Zz", " ", "\n", "é", "日本", "😀", "<", "P>", "<S", "M>", "1", "\0", "e\u0301", "\u00a0", "\u212a"]
    shared = "".join(rng.choices(bits[:8], k=3000))  # a passage that several texts hold
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 2, 5, 40, 400]))) for _ in range(300)]
    texts += [f"{'x' * k} {shared} end{k}" for k in range(20)]
    return [None, "", "a", "<P>", "a <M> b", "a" * 50_000, "é" * 9000, *texts, *texts[:4]]


@pytest.mark.parametrize("remembered", [64_000_000, 1000])
def test_equals_direct_computation(spark, monkeypatch, remembered):
    monkeypatch.setattr(middle_filling, "REMEMBERED_BYTES", remembered)
    rows = [(i - 3, t, 7, "x") for i, t in enumerate(made_up_texts())] + [(None, "no id", 7, "x"), (5, "same id", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, form string").repartition(3)
    got = [tuple(r) for r in output_digests(fill_in_middle(docs)).collect()]
    assert sorted(got, key=str) == sorted((directly(doc, text) for doc, text, *_ in rows), key=str)


def test_shared_passages_are_counted_once():
    memory = middle_filling.ChunkMemory()
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdef ghi.", k=20_000))
    texts = middle_filling.pa.array([f"{k} {passage}" for k in range(10)])
    (s,) = middle_filling.text_slices(texts)
    middle_filling.find_cuts(s, middle_filling.np.zeros((10, 2), int), memory)
    assert memory.size < 2 * len(passage)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
