"""Runnable jobs: each takes a session and a warehouse folder and returns a
DataFrame.

The folder holds one Parquet table per name (``cleaned_comments``,
``comment_facts``, ``span_hits``, ``theme_models``, ``exclusion_lines``,
``knn_exemplars``, ``knn_classes``, ``run_ledger``).  Jobs that write
(exports, run folders, CSV) write under a fresh folder inside the session's
shared checkpoint folder unless given an output location, and return what
they wrote, read back.

Jobs that export or score need a tenant. Those that only read default to the one
with the most fact rows (ties to the smaller id); an on-date export without a date
takes the tenant's latest posting date.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from themescope.functions import text as tx
from themescope.models.standins import HashEncoder, HashRecommendClassifier, StandInSpanModels
from themescope.operators import admission, cleanup, classify, ordering, overlap, scoring, selection
from themescope.plans import cleaning, highlights, reports
from themescope.schema import EXPORT_SCHEMA, KEY, SPAN_COLUMNS, TEXT
from themescope.session import cut_lineage, work_dir
from themescope.sources import config, files, stored_runs
from themescope.sources.ledger import RunLedger
from themescope.sources.tables import Warehouse

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- parameters


def busiest_tenant(facts: DataFrame) -> int:
    """The positive tenant with the most fact rows (ties to the smaller id)."""
    row = (
        facts.where(F.col("up_id") > 0)
        .groupBy("up_id")
        .count()
        .orderBy(F.desc("count"), F.asc("up_id"))
        .select("up_id")
        .first()
    )
    if row is None:
        raise ValueError("no tenant with a positive id in the fact table")
    return int(row[0])


def latest_posting_date(facts: DataFrame, tenant: int) -> dt.date:
    row = facts.where(F.col("up_id") == tenant).select(F.max(F.to_date("posted_date"))).first()
    return row[0]


def _tenant(w: Warehouse, tenant) -> int:
    return selection.require_tenant(tenant) if tenant is not None else busiest_tenant(w.facts)


def _phrases(w: Warehouse) -> DataFrame:
    return config.exclusions_from_lines(w.exclusion_lines)


def _spans(w: Warehouse) -> DataFrame:
    return w.span_hits.select(*SPAN_COLUMNS)


# ---------------------------------------------------------------- selection


def join_comments_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment row joined to every fact row with the same key."""
    w = Warehouse(spark, folder)
    return selection.join_comments_facts(w.comments, w.facts).select(KEY, TEXT, "up_id", "posted_date", "loaded_at")


def filter_tenant_comments(spark: SparkSession, folder: str, tenant=None) -> DataFrame:
    """One tenant's joined comments with text: key, posting date, text."""
    w = Warehouse(spark, folder)
    return selection.filter_tenant_comments(w.comments, w.facts, _tenant(w, tenant))


def rank_by_recency(spark: SparkSession, folder: str, tenant=None) -> DataFrame:
    """A tenant's comments numbered newest first (``rn``)."""
    w = Warehouse(spark, folder)
    return selection.rank_by_recency(w.comments, w.facts, _tenant(w, tenant))


def latest_comments(spark: SparkSession, folder: str, tenant=None, n: int | None = selection.DEFAULT_N) -> DataFrame:
    """A tenant's ``n`` newest comments (``None`` for all)."""
    w = Warehouse(spark, folder)
    return selection.latest_comments(w.comments, w.facts, _tenant(w, tenant), n)


def latest_comments_all_tenants(spark: SparkSession, folder: str, n: int = selection.DEFAULT_N) -> DataFrame:
    """Every tenant's ``n`` newest comments, with the tenant id."""
    w = Warehouse(spark, folder)
    return selection.latest_comments_all_tenants(w.comments, w.facts, n)


def source_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Keys present on only one side of the comment-to-fact join."""
    w = Warehouse(spark, folder)
    return selection.source_orphans(w.comments, w.facts)


def repeated_comment_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that reach scoring more than once."""
    w = Warehouse(spark, folder)
    return selection.repeated_comment_keys(w.comments, w.facts)


def _run_params(run_id, run_date):
    run_id = run_id or str(uuid.uuid4())
    if run_date is None:
        run_date = dt.date.today()
    return run_id, run_date


def export_tenant_comments(
    spark: SparkSession,
    folder: str,
    tenant: int,
    run_id: str | None = None,
    run_date: dt.date | None = None,
    out_root: str | None = None,
    n: int = selection.DEFAULT_N,
) -> DataFrame:
    """Select a tenant's newest comments and write them as the run's raw export."""
    w = Warehouse(spark, folder)
    t = selection.require_tenant(tenant)
    run_id, run_date = _run_params(run_id, run_date)
    root = out_root or work_dir(spark, "runs")
    rows = selection.latest_comments(w.comments, w.facts, t, n)
    path = files.export_raw_run(rows, root, run_date.isoformat(), run_id)
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def export_tenant_comments_on_date(
    spark: SparkSession,
    folder: str,
    tenant: int,
    run_date: dt.date | None = None,
    run_id: str | None = None,
    out_root: str | None = None,
    n: int = selection.DEFAULT_N,
) -> DataFrame:
    """The tenant export restricted to comments posted on the run date."""
    w = Warehouse(spark, folder)
    t = selection.require_tenant(tenant)
    if run_date is None:
        run_date = latest_posting_date(w.facts, t)
    run_id, run_date = _run_params(run_id, run_date)
    root = out_root or work_dir(spark, "runs")
    rows = selection.tenant_comments_on_date(w.comments, w.facts, t, run_date, n)
    path = files.export_raw_run(rows, root, run_date.isoformat(), run_id)
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def incremental_tenant_export(
    spark: SparkSession,
    folder: str,
    tenant: int,
    ledger_dir: str,
    run_id: str | None = None,
    run_date: dt.date | None = None,
    out_root: str | None = None,
    n: int = selection.DEFAULT_N,
) -> DataFrame:
    """Tenant export skipping comments any earlier run scored; the exported
    keys are recorded in the ledger under ``ledger_dir``, which later exports must be
    given too, after the export is written.  Running the same run again selects the same
    comments and replaces its entries."""
    w = Warehouse(spark, folder)
    t = selection.require_tenant(tenant)
    run_id, run_date = _run_params(run_id, run_date)
    root = out_root or work_dir(spark, "runs")
    ledger = RunLedger(spark, ledger_dir, base=w.run_ledger)
    others = ledger.entries().where(F.col("run_id") != run_id)
    rows = selection.latest_comments(w.comments, selection.exclude_processed(w.facts, others), t, n)
    path = files.export_raw_run(rows, root, run_date.isoformat(), run_id)
    written = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    ledger.record(run_id, written)
    return written


def export_busiest_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """The export of the tenant with the most fact rows."""
    return export_tenant_comments(spark, folder, busiest_tenant(Warehouse(spark, folder).facts))


def export_busiest_tenant_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """The same tenant's comments of its latest posting date."""
    return export_tenant_comments_on_date(spark, folder, busiest_tenant(Warehouse(spark, folder).facts))


def export_busiest_tenant_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The same tenant's comments that no run in the warehouse's own ledger has scored."""
    return incremental_tenant_export(spark, folder, busiest_tenant(Warehouse(spark, folder).facts), work_dir(spark, "ledger"))


# ---------------------------------------------------------------- configuration


def load_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The exclusion phrases from the exclusion file's lines."""
    return _phrases(Warehouse(spark, folder))


def load_themes(spark: SparkSession, folder: str) -> DataFrame:
    """The themes that run, in model order, with effective thresholds."""
    return config.load_themes(Warehouse(spark, folder).theme_models)


# ---------------------------------------------------------------- span steps


def filter_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans whose score reaches their theme's threshold."""
    w = Warehouse(spark, folder)
    return admission.filter_threshold(_spans(w), w.theme_models).select(*SPAN_COLUMNS)


def filter_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans whose lower-cased text is not an exclusion phrase."""
    w = Warehouse(spark, folder)
    return admission.filter_exclusions(_spans(w), _phrases(w)).select(*SPAN_COLUMNS)


def admit_spans(spark: SparkSession, folder: str, check_date: dt.date | None = None) -> DataFrame:
    """Raw spans passing threshold and exclusions, as relevant span rows."""
    w = Warehouse(spark, folder)
    return admission.admit_spans(_spans(w), w.theme_models, _phrases(w), check_date).select(
        *SPAN_COLUMNS, "relevant", "pattern_check_date"
    )


def flag_emoji(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans with ``relevant`` 0 where the text holds an emoji."""
    w = Warehouse(spark, folder)
    return cleanup.flag_emoji(_spans(w)).select(
        *[F.col(c).cast("double") if c == "score" else F.col(c) for c in SPAN_COLUMNS], "relevant"
    )


def validate_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans with ``valid``."""
    w = Warehouse(spark, folder)
    out = cleanup.validate_spans(_spans(w), w.comments)
    return out.select(KEY, "theme", "span_ord", "theme_text", "theme_start_char", "theme_end_char", "valid")


def quarantine_invalid_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans failing validation, with the reason."""
    w = Warehouse(spark, folder)
    out = cleanup.quarantine_invalid_spans(_spans(w), w.comments)
    return out.select(KEY, "theme", "span_ord", "theme_text", "theme_start_char", "theme_end_char", "reason")


def repair_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans with repaired boundaries where valid."""
    w = Warehouse(spark, folder)
    out = cleanup.repair_boundaries(_spans(w), w.comments)
    return out.select(*[F.col(c).cast("double") if c == "score" else F.col(c) for c in SPAN_COLUMNS])


def normalize_span_text(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison forms of each raw span's text: norm text, words, tokens."""
    w = Warehouse(spark, folder)
    norm = tx.norm_text(F.col("theme_text"))
    return w.span_hits.select(KEY, "theme", "span_ord", "theme_text", norm.alias("norm_text")).select(
        "*", tx.words(F.col("norm_text")).alias("words"), tx.tokens(F.col("norm_text")).alias("tokens")
    )


def span_emission_order(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans with their position in the comment's emission order."""
    w = Warehouse(spark, folder)
    out = ordering.span_emission_order(_spans(w), w.theme_models)
    return out.select(
        KEY, "theme", "span_ord", "theme_text", "theme_start_char", "theme_end_char",
        F.col("score").cast("double").alias("score"), "emit_pos",
    )


def group_spans_by_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's raw spans nested in emission order."""
    w = Warehouse(spark, folder)
    return ordering.group_spans_by_comment(_spans(w), w.theme_models)


def span_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw span pairs of a comment whose ranges overlap or touch."""
    w = Warehouse(spark, folder)
    return overlap.span_candidate_pairs(_spans(w), w.theme_models)


def shared_words(spark: SparkSession, folder: str) -> DataFrame:
    """Common normalised words of each candidate pair."""
    w = Warehouse(spark, folder)
    return overlap.shared_words(_spans(w), w.theme_models)


def pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Term-count cosine of each candidate pair."""
    w = Warehouse(spark, folder)
    return overlap.pair_cosine(_spans(w), w.theme_models)


def span_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate raw span pairs."""
    w = Warehouse(spark, folder)
    return overlap.span_overlap_pairs(_spans(w), w.theme_models)


def suppress_same_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans with ``relevant`` 0 when a same-theme near-duplicate beats them."""
    w = Warehouse(spark, folder)
    return overlap.suppress_same_theme(_spans(w), w.theme_models)


def suppress_cross_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans flagged by the cross-theme (and same-theme) pass."""
    w = Warehouse(spark, folder)
    return overlap.suppress_cross_theme(_spans(w), w.theme_models)


# ---------------------------------------------------------------- clean-up and models


def clean_scored_spans(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The standard clean-up of raw span output (admission, emoji flag,
    validation, repair, same-theme suppression), written as Parquet."""
    w = Warehouse(spark, folder)
    invalid = Observation("invalid spans")
    out = cleaning.clean_scored_spans(_spans(w), w.comments, w.theme_models, _phrases(w), observation=invalid)
    path = out_path or work_dir(spark, "clean_scored_spans") + "/spans.parquet"
    files.write_table(out, path)
    log.info("%(invalid)s of %(admitted)s admitted spans do not match their comment and were kept as they are", invalid.get)
    return spark.read.parquet(path)


def score_spans_stand_in(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans of every comment from the stand-in span models."""
    w = Warehouse(spark, folder)
    out = scoring.score_spans(w.comments, w.theme_models, StandInSpanModels())
    return out.withColumn("score", F.col("score").cast("double"))


def embed_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in embedding of each distinct raw span text."""
    w = Warehouse(spark, folder)
    return classify.embed_texts(classify.distinct_texts(w.span_hits), HashEncoder())


def knn_predict_theme(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """k-NN theme of each distinct raw span text."""
    w = Warehouse(spark, folder)
    return classify.knn_predict_theme(w.span_hits, w.knn_exemplars, w.knn_classes, HashEncoder(), k)


def relabel_winners(spark: SparkSession, folder: str, mode: str = "text", k: int = 5) -> DataFrame:
    """Cross-theme suppression with k-NN relabelling of the winners."""
    w = Warehouse(spark, folder)
    return classify.relabel_winners(_spans(w), w.theme_models, w.knn_exemplars, w.knn_classes, HashEncoder(), mode, k)


def classify_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned spans with the stand-in recommend label and confidence."""
    w = Warehouse(spark, folder)
    rows = cleaning.clean_scored_spans(_spans(w), w.comments, w.theme_models, _phrases(w))
    out = classify.classify_recommend(rows, HashRecommendClassifier())
    return out.select(KEY, "theme", "span_ord", "theme_text", "relevant", "recommend", "confidence")


# ---------------------------------------------------------------- reports


def _clean_distinct(w: Warehouse) -> DataFrame:
    return cleaning.clean_scored_distinct(_spans(w), w.comments, w.theme_models, _phrases(w))


def span_stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per theme: rows emitted, admitted, flagged, invalid, repaired, suppressed, relevant."""
    w = Warehouse(spark, folder)
    return cleaning.stage_metrics(_spans(w), w.comments, w.theme_models, _phrases(w))


def exclusion_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Spans each exclusion phrase removes."""
    w = Warehouse(spark, folder)
    return reports.exclusion_hit_counts(_spans(w), w.theme_models, _phrases(w))


def tenant_theme_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving spans per tenant, theme and posting month."""
    w = Warehouse(spark, folder)
    return reports.tenant_theme_monthly(_clean_distinct(w), w.facts)


def comment_theme_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's set of surviving themes."""
    return reports.comment_theme_sets(_clean_distinct(Warehouse(spark, folder)))


def top_phrases_per_theme(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent surviving phrases of each theme."""
    return reports.top_phrases_per_theme(_clean_distinct(Warehouse(spark, folder)), k)


def comments_without_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with text but no surviving span."""
    w = Warehouse(spark, folder)
    return reports.comments_without_spans(_clean_distinct(w), w.comments)


def tenant_span_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant, the share of comments with a surviving span."""
    w = Warehouse(spark, folder)
    return reports.tenant_span_coverage(_clean_distinct(w), w.comments, w.facts)


def theme_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Comments in which two themes both survive."""
    return reports.theme_cooccurrence(_clean_distinct(Warehouse(spark, folder)))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spans each candidate threshold would keep, per theme."""
    w = Warehouse(spark, folder)
    return reports.threshold_sweep(w.span_hits, w.theme_models)


def theme_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the theme registry relative to the span output."""
    w = Warehouse(spark, folder)
    return reports.theme_config_check(w.span_hits, w.theme_models)


def approx_distinct_phrases_per_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct surviving phrases per theme."""
    w = Warehouse(spark, folder)
    return reports.approx_distinct_phrases_per_theme(_clean_distinct(w), w.theme_models)


def approx_score_quantiles_per_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of raw scores per theme."""
    w = Warehouse(spark, folder)
    return reports.approx_score_quantiles_per_theme(w.span_hits, w.theme_models)


def review_sample_per_theme(spark: SparkSession, folder: str, k: int = 50, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of surviving spans per theme."""
    w = Warehouse(spark, folder)
    d = _clean_distinct(w)
    rows = cleaning.expand_relevant(d).where(F.col("relevant") == 1)
    return reports.review_sample_per_theme(rows, k, seed)


# ---------------------------------------------------------------- files


def csv_round_trip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the raw span table as CSV and read it back with the same types."""
    w = Warehouse(spark, folder)
    spans = w.span_hits.select(*SPAN_COLUMNS)
    path = out_path or work_dir(spark, "csv") + "/spans.csv"
    files.write_table(spans, path)
    back = files.scan_csv(spark, path, spans.schema)
    return back.withColumn("score", F.col("score").cast("double"))


# ---------------------------------------------------------------- whole jobs


def _cross_theme(w: Warehouse, mode: str = "text", k: int = 5):
    from themescope.plans.runs import CrossTheme

    return CrossTheme(HashEncoder(), classify.Exemplars(w.knn_exemplars, k), w.knn_classes, mode)


def postprocess_span_table(spark: SparkSession, folder: str, mode: str = "text") -> DataFrame:
    """Full clean-up of the admitted span table: emoji flag, validation, repair,
    same- and cross-theme suppression with k-NN relabelling (stand-in
    encoder) and recommend classification (stand-in classifier)."""
    from themescope.plans.runs import postprocess_spans

    w = Warehouse(spark, folder)
    admitted = admission.admit_spans(_spans(w), w.theme_models, _phrases(w))
    return postprocess_spans(
        admitted, w.comments, w.theme_models, cross=_cross_theme(w, mode), classifier=HashRecommendClassifier()
    )


def score_comment_files(
    spark: SparkSession, folder: str, input_path: str | None = None, output_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Score a comment file (default: the warehouse's comment table) or a folder
    of Parquet and CSV files with the stand-in models, post-process, and write
    one output folder per input file."""
    from themescope.plans.runs import score_comment_files as score_files

    w = Warehouse(spark, folder)
    return score_files(
        spark,
        input_path or w.path("cleaned_comments"),
        output_root or work_dir(spark, "scored"),
        run_id or str(uuid.uuid4()),
        w.theme_models,
        _phrases(w),
        StandInSpanModels(),
        cross=_cross_theme(w),
        classifier=HashRecommendClassifier(),
    )


SCORED_COLUMNS = [TEXT, *SPAN_COLUMNS[1:], "relevant", "recommend", "confidence"]


def _scored(rows: DataFrame, *ids: str) -> DataFrame:
    return rows.withColumn("score", F.col("score").cast("double")).select(*ids, *SCORED_COLUMNS)


def score_text_file(spark: SparkSession, folder: str, input_path: str, out_path: str | None = None) -> DataFrame:
    """Score a comment file, or a folder of them, whose records have no key, with the
    models of the warehouse ``folder``, and write all spans with their comments to one
    CSV file. A folder without comment files gives a file with a header only."""
    from themescope.plans.runs import read_comment_input, score_keyless

    w = Warehouse(spark, folder)
    records, _ = read_comment_input(spark, input_path)
    spans = score_keyless(records.select(TEXT), w.theme_models, _phrases(w), StandInSpanModels(), classifier=HashRecommendClassifier())
    out = _scored(spans)
    path = files.write_csv_file(out, out_path or work_dir(spark, "scored") + ".csv")
    return files.scan_csv(spark, path, out.schema)


def rescore_span_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score the comments of the earlier span table ``scored_spans`` again, with the whole
    clean-up; ids and texts stay, the old spans are replaced."""
    from themescope.plans.runs import rescore_spans

    w = Warehouse(spark, folder)
    out = rescore_spans(
        w.table("scored_spans"), w.theme_models, _phrases(w), StandInSpanModels(), cross=_cross_theme(w), classifier=HashRecommendClassifier()
    )
    return _scored(out, "comment_id", KEY)


def score_unscored_comments(spark: SparkSession, folder: str, run_id: str | None = None, out_root: str | None = None) -> DataFrame:
    """Score every tenant's comments that no other run has scored.

    The run's spans and the comments it scored are published together under ``out_root``,
    so a run that stops half-way leaves nothing behind and can be repeated. Later runs
    need the same ``out_root`` to know what this one has scored.
    """
    from themescope.plans.runs import score_comments
    from themescope.sources.run_store import RunStore

    w = Warehouse(spark, folder)
    run_id = run_id or str(uuid.uuid4())
    store = RunStore(spark, out_root or work_dir(spark, "runs"), base=w.run_ledger)
    # Each comment carries its tenants, so that its spans, which repeat the text, need no join.
    tenants = F.sort_array(F.collect_set(F.col("up_id").cast("long"))).alias("up_id")
    owners = w.facts.where(F.col("up_id") > 0).groupBy(KEY).agg(tenants)
    others = store.ledger().where(F.col("run_id") != run_id).select(KEY)
    texts = w.comments.where(F.col(TEXT).isNotNull()).select(KEY, TEXT)
    waiting = texts.join(owners, KEY).join(others, KEY, "left_anti").distinct()
    waiting = cut_lineage(waiting, "unscored")  # scored, then recorded
    scored = score_comments(
        waiting, w.theme_models, _phrases(w), StandInSpanModels(), cross=_cross_theme(w), classifier=HashRecommendClassifier()
    )
    store.publish(run_id, _scored(scored.withColumn("up_id", F.explode("up_id")), "up_id", KEY), waiting)
    written = store.spans(run_id)
    log.info("run %s scored %s comments and wrote %s spans", run_id, waiting.count(), written.count())
    return written


def compare_scoring_runs(spark: SparkSession, folder: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """What a run's spans gained and lost against another run, theme by theme; by
    default the last run against the one before it."""
    spans = Warehouse(spark, folder).table("scored_spans")
    if before is None and after is None:
        before, after = reports.latest_two_runs(spans)
    return reports.compare_scoring_runs(spans, before, after)


def scoring_backlog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's comments by the runs that scored them, and those still waiting."""
    w = Warehouse(spark, folder)
    return reports.scoring_backlog(w.comments, w.facts, w.run_ledger)


def consolidate_run_outputs(spark: SparkSession, runs_root: str, table_path: str | None = None) -> DataFrame:
    """The span files of all runs stored under ``runs_root`` as one table, kept apart by run."""
    return stored_runs.consolidate_runs(spark, runs_root, table_path or work_dir(spark, "all-runs"))


def run_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """When each scoring run ran, how long after the one before it, and how long its
    comments had waited."""
    w = Warehouse(spark, folder)
    return reports.run_latency(w.run_ledger, w.facts)


def tenant_theme_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How often each tenant's comments express each theme, beside all tenants."""
    w = Warehouse(spark, folder)
    return reports.tenant_theme_benchmark(_clean_distinct(w), w.comments, w.facts, w.theme_models)


def highlight_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment cut into segments with the themes that cover them."""
    w = Warehouse(spark, folder)
    themes = [row.theme for row in w.span_hits.select("theme").distinct().collect()]  # one for each model
    return highlights.comment_segments(_clean_distinct(w), w.comments, themes)


def knn_exemplar_check(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each k-NN exemplar's theme beside the one that its neighbours predict."""
    w = Warehouse(spark, folder)
    return classify.knn_exemplar_check(w.knn_exemplars, w.knn_classes, k)


def tenant_scoring_run(
    spark: SparkSession,
    folder: str,
    tenant: int,
    run_id: str | None = None,
    run_date: dt.date | None = None,
    out_root: str | None = None,
    n: int = selection.DEFAULT_N,
) -> DataFrame:
    """A whole run for one tenant, summarised per output shard."""
    from themescope.plans.runs import tenant_scoring_run as run

    w = Warehouse(spark, folder)
    run_id, run_date = _run_params(run_id, run_date)
    return run(
        spark,
        w.comments,
        w.facts,
        w.theme_models,
        _phrases(w),
        StandInSpanModels(),
        selection.require_tenant(tenant),
        out_root or work_dir(spark, "runs"),
        run_id,
        run_date,
        n,
        cross=_cross_theme(w),
        classifier=HashRecommendClassifier(),
    )


def busiest_tenant_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """A whole run for the tenant with the most fact rows."""
    return tenant_scoring_run(spark, folder, busiest_tenant(Warehouse(spark, folder).facts))


def read_input_prefix(spark: SparkSession, input_folder: str) -> DataFrame:
    """Every Parquet and CSV comment file directly under ``input_folder``."""
    from themescope.schema import COMMENT_SCHEMA

    return files.scan_prefix(spark, input_folder, COMMENT_SCHEMA)


# ---------------------------------------------------------------- streams
#
# Each stream keeps its output and progress under ``state_dir``. Given the same folder
# again it goes on where it stopped; without one it starts afresh in a folder of its own.


def stream_span_cleanup(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Clean raw spans as they arrive (the span table read as a stream)."""
    from themescope.streaming.sources import table_stream
    from themescope.streaming.spans import run_span_cleanup

    w = Warehouse(spark, folder)
    stream = table_stream(spark, w.path("span_hits"), w.span_hits.schema, max_files_per_trigger)
    base = state_dir or work_dir(spark, "stream-span-cleanup")
    return run_span_cleanup(stream, w.comments, w.theme_models, _phrases(w), f"{base}/out", f"{base}/checkpoint")


def stream_admitted_span_counts(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Running per-theme emitted and admitted counts over the span stream."""
    from themescope.streaming.sources import table_stream
    from themescope.streaming.spans import run_admitted_counts

    w = Warehouse(spark, folder)
    stream = table_stream(spark, w.path("span_hits"), w.span_hits.schema, max_files_per_trigger)
    base = state_dir or work_dir(spark, "stream-admitted-counts")
    return run_admitted_counts(stream, w.theme_models, _phrases(w), f"{base}/out", f"{base}/checkpoint")


def stream_latest_comments(
    spark: SparkSession, folder: str, n: int = selection.DEFAULT_N, state_dir: str | None = None
) -> DataFrame:
    """Every tenant's newest-n selection, maintained over the fact stream."""
    from themescope.streaming.latest import run_latest_comments
    from themescope.streaming.sources import table_stream

    w = Warehouse(spark, folder)
    stream = table_stream(spark, w.path("comment_facts"), w.facts.schema)
    base = state_dir or work_dir(spark, "stream-latest")
    return run_latest_comments(stream, w.comments, f"{base}/out", f"{base}/checkpoint", n)


def stream_comment_scoring(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Score arriving comment files once each, with the whole clean-up."""
    from themescope.streaming.scoring import run_comment_scoring
    from themescope.streaming.sources import table_stream

    w = Warehouse(spark, folder)
    stream = table_stream(spark, w.path("cleaned_comments"), w.comments.schema)
    base = state_dir or work_dir(spark, "stream-scoring")
    return run_comment_scoring(
        stream,
        w.theme_models,
        _phrases(w),
        StandInSpanModels(),
        f"{base}/out",
        f"{base}/checkpoint",
        f"{base}/ledger",
        cross=_cross_theme(w),
        classifier=HashRecommendClassifier(),
    )


def relabel_in_loop_order(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Cross-theme suppression with relabels applied in loop order, so later
    pairs of a comment see a winner's new theme."""
    w = Warehouse(spark, folder)
    return classify.relabel_in_loop_order(_spans(w), w.theme_models, w.knn_exemplars, w.knn_classes, HashEncoder(), k)


def invalid_span_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per theme: raw spans failing validation, by reason, and their share."""
    w = Warehouse(spark, folder)
    checked = cleanup.with_validity(cleanup.attach_text(_spans(w), w.comments))
    return reports.invalid_span_rates(checked)


def tenant_recommend_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: the recommend labels of its surviving spans."""
    w = Warehouse(spark, folder)
    rows = cleaning.clean_scored_spans(_spans(w), w.comments, w.theme_models, _phrases(w))
    classified = classify.classify_recommend(rows, HashRecommendClassifier())
    return reports.tenant_recommend_mix(classified, w.facts)
