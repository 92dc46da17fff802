"""Ranked search against a direct computation over every document and query."""

import math
import random
import re
from collections import Counter

import pytest

from themescope.llm import lexical_search
from themescope.llm.lexical_search import TERM_PATTERN, best_documents


def terms(text):
    return re.findall(TERM_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def directly(docs, queries, k=10):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for doc, c in counts:
            if doc is None or not c:
                continue
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in words if t in c}
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(12)
    words = ["The", "the", "Élan", "élan", "日本", "x1", "don't", "a_b", "K", "rare", "K", " ", *(f"w{k}" for k in range(40))]
    texts = [" ".join(rng.choices(words, weights=[8] * 6 + [1] * 46, k=rng.choice([1, 3, 10, 60]))) for _ in range(400)]
    copies = ["w1 w2 the rare"] * 60 + ["the w2 W1 RARE!"] * 30  # one class of equal word counts
    docs = list(enumerate([None, "", " .,! ", "the " * 5000, *texts, *copies], start=-5))
    docs += [(None, "w1 rare"), (7, "w1 rare w2"), (7, "w1 rare w2")]
    queries = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)]
    queries += [(90, None), (91, ""), (92, "unseen"), (93, "rare w1"), (93, "w2"), (None, "the"), (94, "rare w1 w1 w2")]
    rng.shuffle(docs)
    return docs, queries


@pytest.mark.parametrize(("query_bytes", "scored_rows"), [(64_000_000, 4096), (700, 7)])
def test_equals_direct_computation(spark, tables, monkeypatch, query_bytes, scored_rows):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "SCORED_ROWS", scored_rows)
    docs, queries = tables
    left = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, vector string").repartition(5)
    right = spark.createDataFrame([(*q, 2) for q in queries], "item_id long, text string, doc_id int")
    got = best_documents(left, right)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == directly(docs, queries)


def test_empty_tables(spark, tables):
    docs, queries = tables
    some_docs, no_docs = spark.createDataFrame(docs[:20], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    some, none = spark.createDataFrame(queries, "item_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert best_documents(no_docs, some).count() == 0
    assert best_documents(some_docs, none).count() == 0


def test_words_of_equal_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(lexical_search, "hash_ranges", lambda data, starts, ends: (ends - starts).astype("uint64"))
    found = lexical_search.Terms(["ab"])
    data = lexical_search.np.frombuffer(b"ab cd ab", "uint8")
    at = lexical_search.np.array([0, 3, 6])
    assert found.find(data, at, at + 2).tolist() == [0, -1, 0]
