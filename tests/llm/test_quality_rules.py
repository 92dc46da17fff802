"""Rule counts against a plain computation, the n-gram model's sums, and the bands."""

import math
import random
import re
from collections import Counter

import pytest

from themescope.llm import quality_rules
from themescope.llm.quality_rules import quality_verdicts

SCHEMA = "doc_id long, text string, lang string, kept string"
WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(lines.values()) - len(lines),
        len(repeated),
    )


def made_up_texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "A", "a", "é#", "%%", "x\xa0y", "łą|", "end.", "\x1f", "ß", "日本", "of"]
    gaps = [" ", " ", " ", "\n", "\n", "\t", "\r\n", "  ", "\x0b"]
    return ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([0, 1, 3, 40, 120]))) for _ in range(n)]


def test_counts_equal_a_plain_computation(spark):
    texts = [None, "", " \n \n", "one", "a b a b a b", "same\nsame\nsame \nsame", "x" * 200_000, "w " * 50_000, *made_up_texts(1, 120)]
    texts += texts[:10]
    docs = spark.createDataFrame([(i, t, [None, "en", "de"][i % 3], "") for i, t in enumerate(texts)], SCHEMA)
    rows = quality_verdicts(docs.repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def plain_model(texts):
    """Probability of every run of four characters, by the rules of the model in plain loops."""
    folded = [re.sub(r"[ \t-\r]", " ", re.sub("[0-9]", "0", t)).lower() for t in texts]
    counts = Counter(gram for t in folded for gram in {("   " + t)[i : i + 4] for i in range(len(t))})
    tables = [counts]
    for _ in range(3):
        tables.append(Counter(gram[1:] for gram in tables[-1]))
    known = unmet = {"": 2.0**-16}
    for table in reversed(tables):
        n1, n2, n3, n4 = (max(1, sum(c == k for c in table.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts = [min(max(k - (k + 1) * y * b / a, k / 10), 0.9 * k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        total, freed = Counter(), Counter()
        for gram, n in table.items():
            total[gram[:-1]] += n
            freed[gram[:-1]] += cuts[min(n, 3) - 1]
        new_known, new_unmet = {}, {}
        for gram, n in table.items():
            c = gram[:-1]
            new_known[gram] = new_unmet[gram] = (n - cuts[min(n, 3) - 1] + freed[c] * known[gram[1:]]) / total[c]
            if n == 1:
                new_unmet[gram] = ((freed[c] - cuts[0]) / (total[c] - 1) if total[c] > 1 else 1) * unmet[gram[1:]]
        known, unmet = new_known, new_unmet
    return folded, unmet


@pytest.mark.parametrize("block", [4_000_000, 100])
def test_perplexity_equals_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(quality_rules, "BLOCK_NGRAMS", block)
    texts = [t for t in made_up_texts(3, 40) if t]
    folded, model = plain_model(texts)
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for r in quality_verdicts(docs).collect():
        text = folded[r.doc_id]
        want = -sum(math.log(model[("   " + text)[i : i + 4]]) for i in range(len(text))) / len(text)
        assert r.log_perplexity == pytest.approx(want, rel=1e-5)


def test_random_letters_of_any_script_are_rejected(spark):
    """Invented Russian-looking prose, and as many letters in random order."""
    rng = random.Random(7)
    words = [a + b for a in "река камень стол окно сад утро город книга".split() for b in ("", "а", "ами", "ов", "ный", "ная")]
    prose = [" ".join(rng.choices(words, k=120)) for _ in range(200)]
    letters = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
    noise = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(120)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "ru", "") for i, t in enumerate(prose + noise)], SCHEMA)
    assert {r.doc_id for r in quality_verdicts(docs).where("kept").collect()} == set(range(200))


def test_odd_documents_leave_the_band(spark):
    """Invented prose of one language, with one text of symbols and one of a single letter."""
    rng = random.Random(4)
    words = [a + b for a in "river stone table window garden morning".split() for b in ("", "s", "ing", "ly", "ed", "er", "y", "est")]
    prose = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    odd = [" ".join(f"{w}%%%&{k}$$" for k, w in enumerate(prose[0].split())), " ".join("q" * (k + 5) for k in range(80))]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(prose + odd)], SCHEMA)
    kept = {r.doc_id for r in quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_copies_of_one_text_do_not_narrow_the_band(spark):
    """Invented prose of varied vocabulary, most rows of which are copies of one text."""
    rng = random.Random(9)
    words = [a + b for a in "river stone table window garden morning".split() for b in ("", "s", "ing", "ly", "ed", "er", "y", "est")]
    prose = [" ".join(rng.choices(rng.sample(words, 12), k=60)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(prose + prose[:1] * 100)], SCHEMA)
    rows = quality_verdicts(docs).collect()
    assert [r.doc_id for r in rows if not r.kept and not r.base_failed] == []
    assert sum(r.kept for r in rows) > 120


def test_no_documents(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
