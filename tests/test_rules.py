"""Hand-derived cases for each span rule.

Every comment, span and key below is made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from themescope.functions import text as tx
from themescope.functions.emoji import contains_emoji
from themescope.models.knn import KnnModel
from themescope.operators import admission, cleanup, overlap, selection
from themescope.plans import cleaning
from themescope.sources.config import exclusions_from_lines

from tests.helpers import comments, phrases, spans, themes


def test_threshold_is_inclusive_and_scores_are_not_rounded(spark):
    th = themes(spark, [("A", 0, 0.5), ("B", 1, 0.9), ("C", 2, 0.8), ("D", 3, None)])
    sp = spans(
        spark,
        [
            ("k", "A", 0, "x", 0, 1, 0.5),
            ("k", "Z", 1, "x", 0, 1, 0.49),
            ("k", "B", 2, "x", 0, 1, 0.9),
            ("k", "C", 3, "x", 0, 1, 0.8),
            ("k", "D", 4, "x", 0, 1, 0.5),
        ],
    )
    kept = {r.theme for r in admission.filter_threshold(sp, th).collect()}
    # float32 0.9 is just below 0.9; float32 0.8 is just above 0.8
    assert kept == {"A", "C", "D"}


def test_exclusions_match_whole_lower_cased_untrimmed_text(spark):
    sp = spans(spark, [("k", "A", 0, "GOOD", 0, 4), ("k", "A", 1, "good,", 0, 5), ("k", "A", 2, "good care", 0, 9)])
    kept = {r.theme_text for r in admission.filter_exclusions(sp, phrases(spark, ["good"])).collect()}
    assert kept == {"good,", "good care"}


def test_exclusion_lines_are_stripped_lowered_and_deduplicated(spark):
    lines = spark.createDataFrame(
        [(1, "Thank You "), (2, "thank you"), (3, "   "), (4, ""), (5, "\tnone"), (6, '"nothing"')],
        "line_no long, raw_line string",
    )
    got = sorted(r.phrase for r in exclusions_from_lines(lines).collect())
    assert got == ['"nothing"', "none", "thank you"]


@pytest.mark.parametrize(
    "text,flag",
    [("ok 😀", True), ("©", True), ("❤️", True), ("room 12 #3", False), ("🇺🇸", False), ("1️⃣", False), ("plain", False)],
)
def test_emoji(spark, text, flag):
    row = spark.createDataFrame([(text,)], "t string").select(contains_emoji(F.col("t")).alias("e")).first()
    assert row.e is flag


def test_validation(spark):
    cm = comments(spark, [("k", "kind staff")])
    sp = spans(
        spark,
        [
            ("k", "A", 0, "kind", 0, 4),
            ("k", "A", 1, "", 4, 4),
            ("k", "A", 2, "kind", -1, 4),
            ("k", "A", 3, "staff", 5, 11),
            ("k", "A", 4, "", 4, 0),
            ("k", "A", 5, "Kind", 0, 4),
            ("missing", "A", 6, "kind", 0, 4),
        ],
    )
    got = {r.span_ord: r.valid for r in cleanup.validate_spans(sp, cm).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    reasons = {r.span_ord: r.reason for r in cleanup.quarantine_invalid_spans(sp, cm).collect()}
    assert reasons == {2: "bad_offsets", 3: "bad_offsets", 4: "bad_offsets", 5: "text_mismatch", 6: "missing_comment"}


@pytest.mark.parametrize(
    "comment,start,end,new_text,new_end",
    [
        ("Great care. Thanks", 0, 11, "Great care", 10),
        ("Great care! Thanks", 0, 10, "Great care!", 11),
        ("Great care!!!", 0, 11, "Great care!!", 12),
        ("Great care.!", 0, 11, "Great care", 10),
        ("Why wait? No", 0, 8, "Why wait?", 9),
        ("well ... ok", 5, 8, "", 5),
        ("(very kind), yes", 0, 12, "(very kind", 10),
        ("so kind…", 0, 8, "so kind…", 8),
        ("kind \nstaff", 0, 6, "kind", 4),
        ("😀 so kind.", 2, 10, "so kind", 9),
    ],
)
def test_repair(spark, comment, start, end, new_text, new_end):
    cm = comments(spark, [("k", comment)])
    sp = spans(spark, [("k", "A", 0, comment[start:end], start, end)])
    r = cleanup.repair_boundaries(sp, cm).first()
    assert (r.theme_text, r.theme_end_char, r.theme_start_char) == (new_text, new_end, start)


def test_repair_leaves_invalid_spans(spark):
    cm = comments(spark, [("k", "Great care. Thanks")])
    sp = spans(spark, [("k", "A", 0, "great care.", 0, 11)])
    r = cleanup.repair_boundaries(sp, cm).first()
    assert (r.theme_text, r.theme_end_char) == ("great care.", 11)


@pytest.mark.parametrize(
    "a,b,shared,dot,na,nb,near",
    [
        ("very kind", "very kind staff", True, 2, 2, 3, True),
        ("kind", "kind staff", True, 1, 1, 2, True),
        ("kind", "very kind staff", True, 1, 1, 3, False),
        ("a", "a", True, 0, 0, 0, False),
        ("well-known", "well known", False, 0, 1, 2, False),
        ("Don't worry", "dont worry", True, 2, 2, 2, True),
        ("good good care", "good care", True, 3, 5, 2, True),
        ("kind…staff", "kind staff", False, 2, 2, 2, False),
        ("I felt safe", "felt safe", True, 2, 2, 2, True),
        ("aa bb cc dd ee ff gg hh ii jj", "aa bb cc dd ee ff gg xx yy zz", True, 7, 10, 10, False),
    ],
)
def test_similarity(spark, a, b, shared, dot, na, nb, near):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    na_, nb_ = tx.norm_text(F.col("a")), tx.norm_text(F.col("b"))
    ta, tb = tx.tokens(na_), tx.tokens(nb_)
    ca, cb = tx.term_counts(ta), tx.term_counts(tb)
    r = df.select(
        F.arrays_overlap(tx.words(na_), tx.words(nb_)).alias("shared"),
        tx.dot_product(ca, tb).alias("dot"),
        tx.squared_norm(ca).alias("na"),
        tx.squared_norm(cb).alias("nb"),
    ).first()
    assert (r.shared, r.dot, r.na, r.nb) == (shared, dot, na, nb)
    is_near = df.select(
        (F.arrays_overlap(tx.words(na_), tx.words(nb_)) & tx.cosine_above(tx.dot_product(ca, tb), tx.squared_norm(ca), tx.squared_norm(cb))).alias("n")
    ).first().n
    assert is_near is near


SUPPRESSION_CASES = [
    ("very kind staff here", [("A", 0, 9), ("A", 0, 15)], [0, 1], [0, 1]),
    ("very kind staff here", [("A", 0, 9), ("A", 0, 9)], [1, 0], [1, 0]),
    ("very kind staff here", [("A", 5, 9), ("A", 5, 15), ("A", 0, 20)], [0, 0, 1], [0, 0, 1]),
    ("very kind staff here", [("A", 0, 9), ("B", 0, 15)], [1, 1], [0, 1]),
    ("very kind staff here", [("A", 0, 9), ("B", 0, 9)], [1, 1], [1, 0]),
    ("kindkind", [("A", 0, 4), ("A", 4, 8)], [1, 0], [1, 0]),
    ("kind kind", [("A", 0, 4), ("A", 5, 9)], [1, 1], [1, 1]),
]


@pytest.mark.parametrize("comment,spec,after_same,after_cross", SUPPRESSION_CASES)
def test_suppression(spark, comment, spec, after_same, after_cross):
    th = themes(spark, [("A", 0, 0.5), ("B", 1, 0.5)])
    sp = spans(spark, [("k", t, i, comment[s:e], s, e) for i, (t, s, e) in enumerate(spec)])
    same = [r.relevant for r in overlap.suppress_same_theme(sp, th).orderBy("emit_pos").collect()]
    cross = [r.relevant for r in overlap.suppress_cross_theme(sp, th).orderBy("emit_pos").collect()]
    assert same == after_same
    assert cross == after_cross


def test_emoji_span_still_suppresses(spark):
    th = themes(spark, [("A", 0, 0.5)])
    cm = comments(spark, [("k", "very kind 😀")])
    sp = spans(spark, [("k", "A", 0, "very kind", 0, 9), ("k", "A", 1, "very kind 😀", 0, 11)])
    rows = cleaning.clean_scored_spans(sp, cm, th, phrases(spark, []), materialize=False)
    assert sorted((r.span_ord, r.relevant) for r in rows.collect()) == [(0, 0), (1, 0)]


def test_copies_all_but_one_lose(spark):
    th = themes(spark, [("A", 0, 0.5)])
    cm = comments(spark, [("k", "kind staff"), ("k", "kind staff")])
    row = ("k", "A", 0, "kind staff", 0, 10)
    sp = spans(spark, [row, row, row, ("k", "A", 1, "...", 0, 3)])
    rows = cleaning.clean_scored_spans(sp, cm, th, phrases(spark, []), materialize=False).collect()
    kind = sorted(r.relevant for r in rows if r.span_ord == 0)
    assert kind == [0, 0, 1]


def test_copy_expansion_in_chunks(spark):
    from themescope.operators.ordering import expand_copies

    d = spark.createDataFrame([("k", 1, 1, 7), ("j", 1, 1, 2)], "comment_unique_key string, d_ord long, first_pos long, copies long")
    rows = expand_copies(d, chunk=3).collect()
    got = sorted((r.comment_unique_key, r.copy_idx, r.emit_pos) for r in rows)
    assert got == sorted([("k", i, i) for i in range(1, 8)] + [("j", 1, 1), ("j", 2, 2)])


def test_knn_ties_go_to_lower_id_and_smaller_class():
    vecs = [[0.0, 0.0], [0.0, 0.0], [1.0, 0.0], [1.0, 0.0], [5.0, 5.0]]
    model = KnnModel.from_rows([5, 1, 3, 2, 4], vecs, [9, 2, 1, 2, 9], k=3)
    # nearest to the origin: ids 1 and 5 (distance 0), then 2 and 3 (distance 1): 1, 5, 2
    assert model.predict(np.array([[0.0, 0.0]]))[0] == 2
    tie = KnnModel.from_rows([1, 2], [[0.0], [0.0]], [7, 3], k=2)
    assert tie.predict(np.array([[0.0]]))[0] == 3


@pytest.mark.parametrize("bad", [None, 0, -3, "7", 1.5, True])
def test_tenant_must_be_positive_integer(bad):
    with pytest.raises(ValueError):
        selection.require_tenant(bad)


RELABEL_CASES = [
    ("very kind staff", [("Gratitude", 0, 15), ("Respect", 0, 9)], "text", ["Gratitude", "Respect"], [1, 0]),
    ("very kind staff", [("Gratitude", 0, 15), ("Respect", 0, 9)], "theme", ["Respect", "Respect"], [1, 0]),
    ("Respect me", [("Gratitude", 0, 10), ("Helpfulness", 0, 7)], "text", ["Respect", "Helpfulness"], [1, 0]),
    (
        "Respect me",
        [("Gratitude", 0, 10), ("Helpfulness", 0, 7), ("Respect", 0, 10)],
        "text",
        ["Respect", "Helpfulness", "Respect"],
        [1, 0, 0],
    ),
]


def _always_respect(spark):
    """A k-NN model whose only exemplar is labelled Respect."""
    ex = spark.createDataFrame([(1, [0.0] * 64, 0)], "exemplar_id long, embedding array<float>, class_id int")
    cl = spark.createDataFrame([(0, "Respect")], "class_id int, theme string")
    return ex, cl


def test_source_query_binds_parameters(spark):
    import datetime as dt

    cm = comments(spark, [("A", "x"), ("B", None), ("C", "z"), ("D", "w")])
    facts = spark.createDataFrame(
        [("A", 7, dt.datetime(2024, 1, 2, 10)), ("B", 7, dt.datetime(2024, 1, 3)), ("C", 7, None), ("D", 8, dt.datetime(2024, 1, 2))],
        "comment_unique_key string, up_id long, posted_date timestamp_ntz",
    )
    tables = {"cleaned_comments": cm, "comment_facts": facts}
    rows = selection.run_source_query(spark, tables, 7).collect()
    assert [r.comment_unique_key for r in rows] == ["C", "A"]
    on_day = selection.run_source_query(spark, tables, 7, dt.date(2024, 1, 2)).collect()
    assert [r.comment_unique_key for r in on_day] == ["A"]
    with pytest.raises(ValueError):
        selection.run_source_query(spark, tables, "7 OR 1=1")


def test_small_dimensions_are_broadcast_without_counting(spark):
    from themescope.operators.sizing import bounded_broadcast, estimated_bytes

    df = themes(spark, [("A", 0, 0.5)])
    assert estimated_bytes(df) is not None
    plan = spans(spark, [("k", "A", 0, "x", 0, 1)]).join(bounded_broadcast(df), "theme")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_span_pairs_shuffle_the_spans_once(spark):
    """Both sides of the join read one shuffle, and spans without a neighbour stay out of it."""
    from themescope.operators import overlap

    th = themes(spark, [("T", 1, 0.5)])
    rows = [("K", "T", 1, "so kind", 0, 7), ("K", "T", 2, "kind", 3, 7), ("K", "T", 3, "nurse", 7, 12), ("K", "T", 4, "far", 20, 23), ("K", "T", 5, "x", 300, 299)]
    d = overlap.prepared(spans(spark, rows), th)
    assert [r.d_ord for r in d.where("alone").orderBy("d_ord").collect()] == [4, 5]
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        near = overlap.distinct_near_duplicates(d).select("loser_ord", "same_theme")
        assert "ReusedExchange" in near._jdf.queryExecution().executedPlan().toString()
        assert sorted(near.collect()) == [(2, True)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_spans_of_a_comment_with_a_long_one_are_placed_once(spark):
    """Short spans aren't repeated for each level of cells up to that of the longest span."""
    from themescope.operators import overlap

    rows = [("K", "T", k, "kind", 10 * k, 10 * k + 12) for k in range(90)] + [("K", "T", 99, "kind staff", 0, 100_000)]
    d = overlap.prepared(spans(spark, rows), themes(spark, [("T", 1, 0.5)]))
    placed = overlap._in_cells(d, overlap.comment_cell_width())
    assert placed.count() == 91 and placed.where("_own").count() == 91
    assert overlap.distinct_candidate_pairs(d).count() == 89 + 90


def test_span_pairs_shuffle_words_as_strings(spark):
    """Strings take less room than arrays, and give the same words and terms again."""
    texts = ["so  kind, so a", "  so\tkind ", "so", "!?", ""]
    d = overlap.prepared(spans(spark, [("K", "T", k, text, 0, 20) for k, text in enumerate(texts)]), themes(spark, [("T", 1, 0.5)]))
    pairs = overlap.distinct_candidate_pairs(d)
    assert "array_join" in pairs._jdf.queryExecution().executedPlan().toString()
    want = {r.d_ord: (r.words, r.toks) for r in d.collect()}
    assert want[1] == (["a", "kind", "so"], ["so", "kind", "so"]) and want[5] == ([], [])
    got = pairs.collect()
    assert len(got) == 10
    for r in got:
        assert (r.words_a, r.toks_a) == want[r.d_ord_a] and (r.words_b, r.toks_b) == want[r.d_ord_b]
