"""Segments, theme shares, waits and exemplar votes on small tables made for the tests."""

import datetime as dt

from tests.helpers import comments, themes
from themescope.plans.highlights import comment_segments
from themescope.plans.reports import run_latency, tenant_theme_benchmark

CLEAN = "comment_unique_key string, theme string, theme_start_char long, theme_end_char long, valid boolean, relevant_copies long"


def test_segments_follow_the_open_themes(spark):
    clean = spark.createDataFrame(
        [
            ("a", "B", 2, 5, True, 1),
            ("a", "B", 5, 7, True, 2),  # touches the one before
            ("a", "A", 4, 9, True, 1),
            ("a", "A", 0, 9, True, 0),  # suppressed
            ("a", "C", 0, 99, False, 1),  # offsets are wrong
            ("a", "C", 3, 3, True, 1),  # empty
            ("c", "A", 0, 1, True, 1),  # a comment without text
        ],
        CLEAN,
    )
    texts = comments(spark, [("a", "01é3😀5678"), ("a", "01é3😀5678"), ("b", " "), ("c", None), ("d", "")])
    rows = comment_segments(clean, texts, ["C", "A", "B"]).orderBy("comment_unique_key", "segment").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 1, 0, 2, "01", []),
        ("a", 2, 2, 4, "é3", ["B"]),
        ("a", 3, 4, 7, "😀56", ["A", "B"]),
        ("a", 4, 7, 9, "78", ["A"]),
        ("b", 1, 0, 1, " ", []),
    ]


def test_equal_shares_have_equal_places(spark):
    clean = spark.createDataFrame([("a", "T", 0, 1, True, 1), ("b", "T", 0, 1, True, 3), ("c", "U", 0, 1, True, 1)], CLEAN)
    texts = comments(spark, [(k, "x") for k in "abcd"] + [("e", None)])
    facts = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "c"), (2, "b"), (2, "d"), (3, "d"), (3, "e"), (0, "a"), (None, "a")], "up_id long, comment_unique_key string"
    )
    rows = tenant_theme_benchmark(clean, texts, facts, themes(spark, [("T", 0, 0.5), ("t", 1, 0.5)])).collect()
    assert {tuple(r) for r in rows} == {
        (1, "T", 2, 1, 0.5, 0.4, 1),
        (2, "T", 2, 1, 0.5, 0.4, 1),
        (3, "T", 1, 0, 0.0, 0.4, 3),
        *((tenant, "t", n, 0, 0.0, 0.0, 1) for tenant, n in ((1, 2), (2, 2), (3, 1))),
    }


def test_only_the_first_scoring_of_a_comment_ends_its_wait(spark):
    day = dt.datetime(2024, 3, 30)  # clocks change the day after in some time zones
    ledger = [("r2", "a", 48), ("r1", "a", 24), ("r1", "b", 25), ("r0", "b", 25), ("r2", "late", 48), ("r2", "no fact", 49)]
    facts = [("a", 0), ("a", 1), ("b", 1.5), ("late", 50)]
    at = "timestampadd(SECOND, cast(hours * 3600 as int), day) as"
    table = spark.createDataFrame([(r, k, float(h), day) for r, k, h in ledger], "run_id string, comment_unique_key string, hours double, day timestamp_ntz")
    loaded = spark.createDataFrame([(k, float(h), day) for k, h in facts], "comment_unique_key string, hours double, day timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = run_latency(
            table.selectExpr("run_id", "comment_unique_key", f"{at} processed_at"), loaded.selectExpr("comment_unique_key", f"{at} loaded_at")
        )
        rows = {r.run_id: (r.comments, r.gap_seconds, r.waits, r.mean_wait_seconds, r.longest_wait_seconds) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    hour = 3600.0
    assert rows == {
        "r1": (2, None, 1, 24 * hour, 24 * hour),
        "r0": (1, hour, 1, 23.5 * hour, 23.5 * hour),
        "r2": (3, 23 * hour, 0, None, None),
    }
