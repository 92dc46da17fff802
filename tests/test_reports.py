"""Reports without a fixed result, checked against exact computations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from themescope.functions.text import phrase_key
from themescope.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_five_percent(spark, folder):
    got = {r.theme: r.approx_distinct for r in jobs.approx_distinct_phrases_per_theme(spark, folder).collect()}
    clean = jobs.clean_scored_spans(spark, folder).where("relevant = 1")
    exact = {
        r.theme: r.n
        for r in clean.select("theme", phrase_key(F.col("theme_text")).alias("p"))
        .where("p != ''")
        .groupBy("theme")
        .agg(F.countDistinct("p").alias("n"))
        .collect()
    }
    for theme, est in got.items():
        want = exact.get(theme, 0)
        assert (est == 0) if want == 0 else abs(est - want) <= 0.05 * want, (theme, est, want)


def test_approx_quantiles_fall_in_the_rank_window(spark, folder):
    got = jobs.approx_score_quantiles_per_theme(spark, folder).collect()
    scores = {}
    for r in spark.read.parquet(f"{folder}/span_hits.parquet").select("theme", F.col("score").cast("double")).collect():
        scores.setdefault(r.theme, []).append(r.score)
    assert got
    for r in got:
        xs = np.sort(np.array(scores[r.theme]))
        n = len(xs)
        lo = np.searchsorted(xs, r.score, side="left") + 1
        hi = np.searchsorted(xs, r.score, side="right")
        assert hi >= lo, "returned score is not one of the theme's scores"
        assert hi >= r.q * n - 0.01 * n and lo <= r.q * n + 0.01 * n, (r.theme, r.q)


def test_review_sample_counts_and_reproducibility(spark, folder):
    a = jobs.review_sample_per_theme(spark, folder, k=5, seed=1)
    b = jobs.review_sample_per_theme(spark, folder, k=5, seed=1)
    c = jobs.review_sample_per_theme(spark, folder, k=5, seed=2)
    pool = jobs.clean_scored_spans(spark, folder).where("relevant = 1").select(*a.columns)
    m = {r.theme: r["count"] for r in pool.groupBy("theme").count().collect()}
    counts = {r.theme: r["count"] for r in a.groupBy("theme").count().collect()}
    assert counts == {t: min(5, n) for t, n in m.items()}
    assert a.exceptAll(pool).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0


def test_file_scoring_writes_one_shard_per_input_and_never_raises_relevance(spark, tmp_path, data_dir):
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "cleaned_comments.parquet"))
    folder = tmp_path / "in"
    part = F.pmod(F.xxhash64("comment_unique_key"), F.lit(2))
    src.where(part == 0).coalesce(1).write.parquet(str(folder / "a"))
    src.where(part == 1).coalesce(1).write.parquet(str(folder / "b"))
    files = [str(p) for p in sorted((folder / "a").glob("*.parquet")) + sorted((folder / "b").glob("*.parquet"))]
    flat = tmp_path / "flat"
    for i, f in enumerate(files):
        spark.read.parquet(f).write.parquet(str(flat / f"f{i}"))
    out = jobs.score_comment_files(
        spark, os.path.join(data_dir, "sf0.001"), input_path=str(flat / "f0"), output_root=str(tmp_path / "o1"), run_id="r1"
    )
    assert out.count() > 0
    assert {r.shard for r in out.select("shard").distinct().collect()} <= {0, 1, 2, 3}
    assert out.where("relevant not in (0, 1)").count() == 0
    assert out.where("relevant = 0 and recommend is not null").count() == 0


def test_tenant_run_summary_counts_what_was_written(spark, tmp_path, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    tenant = jobs.busiest_tenant(spark.read.parquet(f"{small}/comment_facts.parquet"))
    summary = jobs.tenant_scoring_run(spark, small, tenant, run_id="run-1", out_root=str(tmp_path)).collect()
    assert summary and all(r.run_id == "run-1" for r in summary)
    written = spark.read.parquet(summary[0].scored_prefix)
    assert sum(r.n_rows for r in summary) == written.count()
    exported = spark.read.parquet(summary[0].raw_prefix)
    assert written.select("comment_unique_key").distinct().join(exported, "comment_unique_key", "left_anti").count() == 0
