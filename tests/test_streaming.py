"""Streams give the batch result whatever the batching, and survive restarts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from themescope.operators import admission, cleanup, selection
from themescope.plans import jobs
from themescope.sources.config import exclusions_from_lines
from themescope.sources.tables import Warehouse
from themescope.streaming import latest, spans


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet folders, split by row hash."""
    df = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)) + 1)
    for p in range(1, parts + 1):
        df.where(F.col("_part") == p).drop("_part").write.mode("append").parquet(f"{folder}/p{p:03d}")
    return [f"{folder}/p{p:03d}" for p in range(1, parts + 1)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def wh(spark, sf_small):
    return Warehouse(spark, sf_small)


def test_span_cleanup_stream_equals_batch(spark, wh, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    phrases = exclusions_from_lines(wh.exclusion_lines)
    for i, folder in enumerate(_split(wh.span_hits, str(tmp_path / "staging"), 3)):
        spark.read.parquet(folder).write.parquet(str(src / f"batch{i}"))
    stream = spark.readStream.schema(wh.span_hits.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(str(src))
    got = spans.run_span_cleanup(stream, wh.comments, wh.theme_models, phrases, str(tmp_path / "out"), str(tmp_path / "ck"))
    adm = admission.admit_spans(wh.span_hits, wh.theme_models, phrases).drop("pattern_check_date")
    want = cleanup.repair_boundaries(cleanup.flag_emoji(adm), wh.comments)
    assert _same(got, want.select(*got.columns))


def test_admitted_counts_survive_a_restart(spark, wh, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    phrases = exclusions_from_lines(wh.exclusion_lines)
    staged = _split(wh.span_hits, str(tmp_path / "staging"), 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(wh.span_hits.schema).option("recursiveFileLookup", "true").parquet(str(src))
        return spans.run_admitted_counts(stream, wh.theme_models, phrases, out, ck)

    spark.read.parquet(staged[0]).write.parquet(str(src / "a"))
    run()
    spark.read.parquet(staged[1]).write.parquet(str(src / "b"))
    got = run()
    flagged = spans.admitted_flag(wh.span_hits, wh.theme_models, phrases)
    want = flagged.groupBy("theme").agg(
        F.count(F.lit(1)).alias("emitted"), F.sum(F.col("admitted").cast("long")).alias("admitted")
    )
    assert _same(got.select("theme", "emitted", "admitted"), want)


def test_latest_comments_stream_takes_late_rows(spark, wh, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    facts = wh.facts.withColumn("_part", F.ntile(4).over(Window.orderBy("loaded_at")))
    for p in range(1, 5):
        facts.where(F.col("_part") == p).drop("_part").write.parquet(str(src / f"p{p}"))
    stream = spark.readStream.schema(wh.facts.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(str(src))
    got = latest.run_latest_comments(stream, wh.comments, str(tmp_path / "out"), str(tmp_path / "ck"), n=5)
    want = selection.latest_comments_all_tenants(wh.comments, wh.facts, n=5)
    assert _same(got, want)


def test_span_cleanup_restart_neither_loses_nor_repeats(spark, wh, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    phrases = exclusions_from_lines(wh.exclusion_lines)
    staged = _split(wh.span_hits, str(tmp_path / "staging"), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(wh.span_hits.schema).option("recursiveFileLookup", "true").parquet(str(src))
        return spans.run_span_cleanup(stream, wh.comments, wh.theme_models, phrases, out, ck)

    spark.read.parquet(staged[0]).write.parquet(str(src / "a"))
    run()
    run()  # a restart with nothing new adds nothing
    for i, folder in enumerate(staged[1:]):
        spark.read.parquet(folder).write.parquet(str(src / f"b{i}"))
    got = run()
    adm = admission.admit_spans(wh.span_hits, wh.theme_models, phrases).drop("pattern_check_date")
    want = cleanup.repair_boundaries(cleanup.flag_emoji(adm), wh.comments)
    assert _same(got, want.select(*got.columns))


def test_latest_comments_restart_gives_the_same_selection(spark, wh, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    facts = wh.facts.withColumn("_part", F.ntile(3).over(Window.orderBy("loaded_at")))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(wh.facts.schema).option("recursiveFileLookup", "true").parquet(str(src))
        return latest.run_latest_comments(stream, wh.comments, out, ck, n=3)

    facts.where(F.col("_part") == 1).drop("_part").write.parquet(str(src / "p1"))
    run()
    for p in (2, 3):
        facts.where(F.col("_part") == p).drop("_part").write.parquet(str(src / f"p{p}"))
    got = run()
    want = selection.latest_comments_all_tenants(wh.comments, wh.facts, n=3)
    assert _same(got, want)


def test_jobs_stream_tables_stored_as_folders(spark, wh, tmp_path):
    for name in ("cleaned_comments", "comment_facts", "span_hits", "theme_models", "exclusion_lines"):
        wh.table(name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_admitted_span_counts, jobs.stream_span_cleanup, jobs.stream_latest_comments):
        got = job(spark, str(tmp_path))
        assert got.count() > 0 and _same(got, job(spark, wh.folder))
