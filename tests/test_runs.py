"""Runs over files and tenants: odd inputs, restarts and empty results."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from tests.helpers import comments, spans
from themescope.operators.overlap import _in_cells
from themescope.plans import jobs


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_rerun_of_an_incremental_export_repeats_it(spark, sf_small, tmp_path):
    tenant = jobs.busiest_tenant(spark.read.parquet(f"{sf_small}/comment_facts.parquet"))

    def export(run):
        rows = jobs.incremental_tenant_export(
            spark, sf_small, tenant, ledger_dir=f"{tmp_path}/ledger", run_id=run, run_date=dt.date(2026, 1, 1), out_root=str(tmp_path), n=3
        )
        return sorted(r.comment_unique_key for r in rows.collect())

    first = export("one")
    assert len(first) == 3 and export("one") == first
    assert not set(export("two")) & set(first)


def test_stream_job_resumes(spark, sf_small, tmp_path):
    first = jobs.stream_span_cleanup(spark, sf_small, state_dir=str(tmp_path / "state")).count()
    assert first > 0
    assert jobs.stream_span_cleanup(spark, sf_small, state_dir=str(tmp_path / "state")).count() == first


def test_invalid_spans_are_counted(spark, sf_small, tmp_path, caplog):
    with caplog.at_level(logging.INFO, logger="themescope"):
        jobs.clean_scored_spans(spark, sf_small, str(tmp_path / "spans.parquet"))
    assert "admitted spans do not match their comment" in caplog.text


def test_a_wrong_offset_leaves_other_spans_in_small_cells(spark):
    rows = [("K", "T", i, "x", 200 * i, 200 * i + 5) for i in range(50)] + [("K", "T", 99, "x", 10**9, 10**9 + 3)]
    placed = _in_cells(spans(spark, rows).withColumn("longest", F.lit(5)), 128)
    assert placed.groupBy("_level", "_cell").count().agg(F.max("count")).first()[0] == 1


def test_exclusions_of_a_file_address(spark, tmp_path):
    from themescope.sources.config import load_exclusions_file

    write(tmp_path / "words.txt", "Ok\n")
    assert load_exclusions_file(spark, f"file://{tmp_path}/words.txt").collect()[0].phrase == "ok"
    assert comments(spark, []).count() == load_exclusions_file(spark, f"file://{tmp_path}/none.txt").count() == 0


def test_spans_are_shuffled_once_to_collapse_check_and_number_them(spark):
    from themescope.operators.cleanup import attach_text
    from themescope.operators.ordering import collapse_copies, number_distinct

    found = spark.createDataFrame([("a", "Mood", 0, 1, "kind", 0, 4, 0, 1, 0.9)] * 3, (
        "comment_unique_key string, theme string, span_ord int, theme_ord int, theme_text string, theme_start_char long,"
        " theme_end_char long, theme_start_token long, theme_end_token long, score double"
    ))
    texts = spark.createDataFrame([("a", "kind staff")], "comment_unique_key string, cleaned_comment string")
    numbered = number_distinct(attach_text(collapse_copies(found), texts))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the spans, and the texts
    assert [r.copies for r in numbered.collect()] == [3]
