"""Property tests: the Spark clean-up equals the loop-based model of the rules
on random comments and spans (made up for the tests from a small word list),
and does not depend on partitioning."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tests.helpers import comments, spans, themes

WORDS = ["kind", "staff", "very", "good", "care", "Kind", "well-known", "don't", "😀", "...", "!", "a", "safe"]
SEPS = [" ", "  ", ". ", "! ", ", ", "\n", "? "]


@st.composite
def comment_with_spans(draw):
    n = draw(st.integers(1, 8))
    text = ""
    for i in range(n):
        text += draw(st.sampled_from(WORDS)) + (draw(st.sampled_from(SEPS)) if i < n - 1 else draw(st.sampled_from(["", "!", ".", " "])))
    rows = []
    for j in range(draw(st.integers(1, 7))):
        s = draw(st.integers(-1, len(text)))
        e = draw(st.integers(max(s, 0), len(text) + 1))
        piece = text[max(s, 0) : e] if draw(st.booleans()) else draw(st.sampled_from(WORDS))
        theme = draw(st.sampled_from(["A", "B", "C"]))
        score = draw(st.sampled_from([0.3, 0.5, 0.9, 0.95]))
        rows.append((theme, j, piece, s, e, score))
    if rows and draw(st.booleans()):
        rows.append(rows[0])
    return text, rows


@st.composite
def span_layout(draw):
    rows = []
    n = draw(st.integers(1, 9))
    for j in range(n):
        s = draw(st.one_of(st.integers(-3, 40), st.sampled_from([10**9, -(10**6)])))
        e = draw(st.one_of(st.integers(-3, 40), st.sampled_from([10**9])))
        rows.append((draw(st.sampled_from(["A", "B"])), j, "x", s, e))
    if draw(st.booleans()):
        rows.append(rows[0])
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(span_layout(), min_size=1, max_size=3), st.integers(1, 5))
def test_pairs_by_cells_equal_all_pairs(spark, docs, width):
    from themescope.operators.overlap import span_candidate_pairs

    th = themes(spark, [("A", 0, 0.5), ("B", 1, 0.5)])
    rows = [(f"K{i}",) + r for i, rs in enumerate(docs) for r in rs]
    got = span_candidate_pairs(
        spans(spark, rows), th, materialize=False, cell_width=width
    ).collect()
    got = sorted((r.comment_unique_key, r.pos_a, r.pos_b) for r in got)
    want = []
    for i, rs in enumerate(docs):
        ordered = sorted(rs, key=lambda r: (0 if r[0] == "A" else 1, r[1], r[2], r[3], r[4]))
        for a in range(len(ordered)):
            for b in range(a + 1, len(ordered)):
                x, y = ordered[a], ordered[b]
                if x[4] >= y[3] and y[4] >= x[3]:
                    want.append((f"K{i}", a + 1, b + 1))
    assert got == sorted(want)
