"""Scoring without keys, of earlier span tables and of what no run has scored yet.

All comments are made up for the tests.
"""

import datetime as dt

import pytest
from tests.helpers import spans
from themescope.plans import jobs, reports
from themescope.schema import KEY
from themescope.sources import run_store
from themescope.sources.run_store import RunStore

THEMES = {"Thanks": {"theme_ord": 1, "threshold": 0.3}, "Staff_Kindness": {"theme_ord": 0, "threshold": 0.2}}
TRIGGERS = {"Thanks": "thank", "Staff_Kindness": "kind"}
TEXTS = ["So thank you all, thank you very much!", "kind and  thank \U0001f600 you", "They were kind thank kind people.", ' "kind", thank\r\nyou ', "NA", "", "thank you"]


def found(rows, group):
    return sorted((r[group], r.cleaned_comment, r.theme, r.span_ord, r.theme_text, r.theme_start_char, r.theme_end_char, r.relevant) for r in rows)


def test_a_stop_before_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    store = RunStore(spark, str(tmp_path / "runs"))
    table = spark.createDataFrame([("K1", 1), ("K2", 2)], f"{KEY} string, n int")
    store.publish("one", table, table, at=dt.datetime(2026, 1, 2))
    with monkeypatch.context() as stopped:
        stopped.setattr(run_store, "create_empty_file", lambda *_: 1 / 0)
        for run in ("one", "two"):
            with pytest.raises(ZeroDivisionError):
                store.publish(run, table.limit(0), table.limit(1))
    assert store.spans("one").count() == 2
    assert {tuple(r) for r in store.ledger().collect()} == {("one", k, dt.datetime(2026, 1, 2)) for k in ("K1", "K2")}
    store.publish("one", table.limit(0), table)
    assert store.spans("one").count() == 0 and store.ledger().count() == 2
    assert store.ledger().first().processed_at == dt.datetime(2026, 1, 2)


def test_unscored_comments_are_scored_once(spark, sf_small, tmp_path):
    def score(run):
        return sorted(map(str, jobs.score_unscored_comments(spark, sf_small, run, str(tmp_path / "runs")).collect()))

    ledger = RunStore(spark, str(tmp_path / "runs")).ledger
    first = score("one")
    entries = sorted(map(str, ledger().collect()))
    assert first and score("one") == first and sorted(map(str, ledger().collect())) == entries
    assert score("two") == [] and sorted(map(str, ledger().collect())) == entries
    comments, facts = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("cleaned_comments", "comment_facts"))
    known = spark.read.parquet(f"{sf_small}/run_ledger.parquet")
    want = comments.where("cleaned_comment is not null").join(facts.where("up_id > 0"), KEY, "left_semi").join(known, KEY, "left_anti")
    assert len(entries) == want.select(KEY).distinct().count()


def test_swapping_runs_swaps_the_columns(spark):
    rows = [("a", 1, "K", "T", 0, 5, 0.5), ("a", 1, "K", "T", 0, 5, 0.75), ("a", 1, "K", "T", 6, 9, 0.5), ("b", 1, "K", "T", 0, 5, 0.25), ("b", 1, "K", "U", 0, 5, 0.5), ("c", 1, "K", "V", 0, 5, 1.0)]
    table = spark.createDataFrame(rows, "run_id string, comment_id long, comment_unique_key string, theme string, theme_start_char long, theme_end_char long, score double")
    assert {tuple(r) for r in reports.compare_scoring_runs(table, "a", "b").collect()} == {("T", 1, 1, 0, 0.75, 0.25), ("U", 0, 0, 1, None, None)}
    assert {tuple(r) for r in reports.compare_scoring_runs(table, "b", "a").collect()} == {("T", 1, 0, 1, 0.25, 0.75), ("U", 0, 1, 0, None, None)}
    dated = table.where("run_id = 'c'").selectExpr("*", "'2026-01-01' as pattern_check_date")
    assert reports.latest_two_runs(dated) == (None, "c") and reports.latest_two_runs(dated.limit(0)) == (None, None)
    assert [tuple(r) for r in reports.compare_scoring_runs(dated, None, "c").collect()] == [("V", 0, 0, 1, None, None)]
    assert reports.compare_scoring_runs(dated, None, None).count() == 0


def test_backlog_counts_each_comment_once(spark):
    texts = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "y"), ("C", None), ("D", "z")], f"{KEY} string, cleaned_comment string")
    facts = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (2, "A"), (2, "C"), (0, "D"), (3, "Z")], f"up_id int, {KEY} string")
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    ledger = spark.createDataFrame([("r", "A", day[0]), ("r", "A", day[1]), ("s", "A", day[2]), ("s", "D", day[3]), ("s", "gone", day[3])], f"run_id string, {KEY} string, processed_at timestamp_ntz")
    want = {(1, "scored", "r", 1, day[1]), (1, "scored", "s", 1, day[2]), (1, "waiting", "", 1, None)}
    want |= {(2, "scored", "r", 1, day[1]), (2, "scored", "s", 1, day[2]), (2, "waiting", "", 0, None)}
    assert {tuple(r) for r in reports.scoring_backlog(texts, facts, ledger).collect()} == want
