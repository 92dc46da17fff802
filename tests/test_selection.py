"""Selections and reports on small made-up tables, with the expected rows written out."""

import datetime as dt

import pytest

from themescope.operators import selection
from themescope.plans import jobs, reports

from tests.helpers import comments, spans, themes

JAN, FEB = dt.datetime(2026, 1, 5, 9), dt.datetime(2026, 2, 3, 8)


@pytest.fixture(scope="module")
def texts(spark):
    return comments(spark, [("A", "one"), ("B", "two"), ("B", "two again"), ("C", None), ("D", ""), ("E", "five"), ("Z", "alone")])


@pytest.fixture(scope="module")
def facts(spark):
    rows = [("A", 7, JAN), ("B", 7, FEB), ("C", 7, FEB), ("D", 7, None), ("E", 7, FEB), ("E", 8, JAN), ("E", 8, JAN), ("X", 8, FEB), ("A", 0, JAN)]
    return spark.createDataFrame(rows, "comment_unique_key string, up_id long, posted_date timestamp")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


@pytest.mark.parametrize(("n", "keys"), [(0, ""), (1, "D"), (2, "BD"), (3, "BBD"), (4, "BBDE"), (5, "ABBDE"), (9, "ABBDE"), (None, "ABBDE")])
def test_newest_comments_of_a_tenant(texts, facts, n, keys):
    """Rows without a date come first, then later dates, then smaller keys; null texts never."""
    got = selection.latest_comments(texts, facts, 7, n)
    assert sorted(r.comment_unique_key for r in got.collect()) == list(keys)


def test_the_cut_is_found_first(texts, facts):
    plan = selection.latest_comments(texts, facts, 7, 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") == 2 and "Subquery" in plan


def test_numbering_and_every_tenant(texts, facts):
    ranked = selection.rank_by_recency(texts, facts, 7)
    assert [r.comment_unique_key for r in ranked.orderBy("rn").collect()] == ["D", "B", "B", "E", "A"]
    newest = selection.latest_comments_all_tenants(texts, facts, 1)
    assert rows(newest, "up_id", "comment_unique_key") == [(7, "D"), (8, "E")]


def test_keys_on_one_side_and_repeated_keys(texts, facts):
    assert rows(selection.source_orphans(texts, facts)) == [("comment_only", "Z", 1), ("fact_only", "X", 1)]
    # key, fact rows, comment rows, joined rows, dates, tenants
    names = ["comment_unique_key", "fact_rows", "comment_rows", "joined_rows", "dates", "tenants"]
    assert rows(selection.repeated_comment_keys(texts, facts), *names) == [("A", 2, 1, 2, 1, 2), ("B", 1, 2, 2, 1, 1), ("E", 3, 1, 3, 2, 2)]


def test_exports_refuse_a_missing_tenant(spark, sf_small):
    with pytest.raises(TypeError):
        jobs.export_tenant_comments(spark, sf_small)
    with pytest.raises(ValueError):
        jobs.export_tenant_comments(spark, sf_small, None)


@pytest.fixture(scope="module")
def clean(spark):
    survivors = [("A", "Care", "Kind ", 2), ("A", "Wait", "slow", 1), ("B", "Care", "kind", 1), ("B", "Care", "warm", 0), ("E", "Wait", "long", 1)]
    return spark.createDataFrame(survivors, "comment_unique_key string, theme string, theme_text string, relevant_copies long")


def test_reports_of_surviving_spans(spark, texts, facts, clean):
    jan, feb = JAN.date().replace(day=1), FEB.date().replace(day=1)
    assert rows(reports.tenant_theme_monthly(clean, facts), "up_id", "theme", "month", "spans", "comments") == sorted(
        [(7, "Care", jan, 2, 1), (7, "Care", feb, 1, 1), (7, "Wait", jan, 1, 1), (7, "Wait", feb, 1, 1), (8, "Wait", jan, 1, 1)], key=repr
    )
    assert rows(reports.comment_theme_sets(clean)) == [("A", ["Care", "Wait"], 3), ("B", ["Care"], 1), ("E", ["Wait"], 1)]
    assert rows(reports.top_phrases_per_theme(clean, 1)) == [("Care", 1, "kind", 3), ("Wait", 1, "long", 1)]
    assert rows(reports.comments_without_spans(clean, texts)) == [("Z", 5)]
    assert rows(reports.tenant_span_coverage(clean, texts, facts)) == [(7, 4, 3, 0.75), (8, 1, 1, 1.0)]
    assert rows(reports.theme_cooccurrence(clean)) == [("Care", "Wait", 1)]


def test_reports_of_the_registry(spark):
    registry = themes(spark, [("Care", 0, 0.5), ("Wait", 1, None)])
    found = spans(spark, [("A", "Care", 0, "ok", 0, 2, 0.75), ("A", "Other", 0, "ok", 0, 2, 0.75), ("B", "Care", 0, "ok", 0, 2, 0.25)])
    assert rows(reports.theme_config_check(found, registry)) == [("default_threshold", "Wait", 0), ("unregistered", "Other", 1)]
    words = spark.createDataFrame([("ok",), ("fine",)], "phrase string")
    hits = dict((r.phrase, r.hits) for r in reports.exclusion_hit_counts(found, registry, words).collect())
    assert hits["fine"] == 0 and hits["ok"] >= 1
