"""Reports over cleaned spans, raw model output and the source tables.

Reports read the distinct cleaned-span table and weight each distinct span by
``relevant_copies`` (how many of its copies survive), so rows never need to
be expanded for counting, and aggregate partially before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themescope.functions.text import phrase_key, strip_ws
from themescope.operators import admission
from themescope.operators.selection import global_row_number
from themescope.operators.sizing import bounded_broadcast
from themescope.schema import KEY, TEXT

# Candidate thresholds of the sweep: k / 20 for k = 1 .. 19.
SWEEP_STEPS = 20


def relevant_by_comment_theme(clean: DataFrame) -> DataFrame:
    """``(key, theme, n)``: surviving span rows per comment and theme."""
    return (
        clean.where(F.col("relevant_copies") > 0)
        .groupBy(KEY, "theme")
        .agg(F.sum("relevant_copies").alias("n"))
    )


def tenant_theme_monthly(clean: DataFrame, facts: DataFrame) -> DataFrame:
    """Surviving spans per tenant, theme and posting month; repeated facts count once."""
    months = (
        facts.where((F.col("up_id") > 0) & F.col("posted_date").isNotNull())
        .select(KEY, "up_id", F.trunc(F.to_date("posted_date"), "month").alias("month"))
        .distinct()
    )
    per = relevant_by_comment_theme(clean)
    return (
        per.join(months, KEY, "inner")
        .groupBy("up_id", "theme", "month")
        .agg(F.sum("n").cast("long").alias("spans"), F.count(F.lit(1)).cast("long").alias("comments"))
    )


def comment_theme_sets(clean: DataFrame) -> DataFrame:
    """Per comment with a surviving span: its sorted theme set and span count."""
    per = relevant_by_comment_theme(clean)
    return per.groupBy(KEY).agg(
        F.array_sort(F.collect_list("theme")).alias("themes"), F.sum("n").cast("long").alias("n_spans")
    )


def phrases(clean: DataFrame) -> DataFrame:
    """``(theme, phrase, n)`` for surviving spans; phrase = stripped, lower-cased text."""
    return (
        clean.where(F.col("relevant_copies") > 0)
        .withColumn("phrase", phrase_key(F.col("theme_text")))
        .where(F.col("phrase") != "")
        .groupBy("theme", "phrase")
        .agg(F.sum("relevant_copies").alias("n"))
    )


def top_phrases_per_theme(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent phrases of each theme (ties by phrase)."""
    w = Window.partitionBy("theme").orderBy(F.desc("n"), F.asc("phrase"))
    return (
        phrases(clean)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("theme", F.col("rank").cast("int"), "phrase", F.col("n").cast("long"))
    )


def approx_distinct_phrases_per_theme(clean: DataFrame, theme_models: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct phrases per theme with a model."""
    est = (
        clean.where(F.col("relevant_copies") > 0)
        .withColumn("phrase", phrase_key(F.col("theme_text")))
        .where(F.col("phrase") != "")
        .groupBy("theme")
        .agg(F.approx_count_distinct("phrase", rsd).alias("_est"))
    )
    themes = theme_models.where(F.col("model_uri").isNotNull()).select("theme")
    return themes.join(est, "theme", "left").select(
        "theme", F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("approx_distinct")
    )


def comments_without_spans(clean: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments with non-blank text and no surviving span."""
    texts = (
        comments.where(F.col(TEXT).isNotNull() & (strip_ws(F.col(TEXT)) != ""))
        .groupBy(KEY)
        .agg(F.max(F.length(TEXT)).cast("long").alias("n_chars"))
    )
    covered = clean.where(F.col("relevant_copies") > 0).select(KEY).distinct()
    return texts.join(covered, KEY, "left_anti")


def tenant_span_coverage(clean: DataFrame, comments: DataFrame, facts: DataFrame) -> DataFrame:
    """Per tenant: comments with text, those with a surviving span, and the share."""
    keys = comments.where(F.col(TEXT).isNotNull()).select(KEY).distinct()
    tenants = facts.where(F.col("up_id") > 0).select(KEY, "up_id").distinct()
    tk = tenants.join(keys, KEY, "inner")
    covered = clean.where(F.col("relevant_copies") > 0).select(KEY).distinct().withColumn("_cov", F.lit(1))
    per = tk.join(covered, KEY, "left").groupBy("up_id").agg(
        F.count(F.lit(1)).cast("long").alias("comments"),
        F.count("_cov").cast("long").alias("covered"),
    )
    return per.withColumn("share", F.col("covered") / F.col("comments"))


def theme_cooccurrence(clean: DataFrame) -> DataFrame:
    """Comments in which two different themes both survive (at most one row
    per theme pair and comment; a comment has few themes)."""
    ct = relevant_by_comment_theme(clean).select(KEY, "theme")
    a = ct.select(KEY, F.col("theme").alias("theme_a"))
    b = ct.select(F.col(KEY).alias("_k"), F.col("theme").alias("theme_b"))
    pairs = a.join(b, (F.col(KEY) == F.col("_k")) & (F.col("theme_a") < F.col("theme_b")))
    return pairs.groupBy("theme_a", "theme_b").agg(F.count(F.lit(1)).cast("long").alias("comments"))


def threshold_sweep(spans: DataFrame, theme_models: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Rows each candidate threshold k/steps would keep, per theme with a model.

    One aggregation pass computes every candidate as a conditional count; the
    candidates are then unpivoted.
    """
    score = F.col("score").cast("double")
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.sum(F.when(score >= F.lit(k) / F.lit(steps), 1).otherwise(0)).alias(f"k{k}") for k in range(1, steps)]
    counts = spans.groupBy("theme").agg(*aggs)
    themes = theme_models.where(F.col("model_uri").isNotNull()).select(
        "theme", F.coalesce(F.col("threshold"), F.lit(0.5)).alias("_eff")
    )
    joined = themes.join(counts, "theme", "left")
    entries = F.array(
        *[
            F.struct(
                (F.lit(k).cast("double") / F.lit(steps).cast("double")).alias("threshold"),
                F.coalesce(F.col(f"k{k}"), F.lit(0)).cast("long").alias("kept"),
            )
            for k in range(1, steps)
        ]
    )
    return joined.select("theme", "_eff", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"), F.inline(entries)).select(
        "theme", "threshold", "kept", "total", (F.col("threshold") == F.col("_eff")).alias("current")
    )


def theme_config_check(spans: DataFrame, theme_models: DataFrame) -> DataFrame:
    """Registry problems: unregistered emitted themes, entries without a model,
    and models relying on the default threshold."""
    counts = spans.groupBy("theme").agg(F.count(F.lit(1)).alias("n_spans"))
    reg = theme_models.select("theme", "model_uri", "threshold")
    unregistered = counts.join(reg, "theme", "left_anti").select(F.lit("unregistered").alias("issue"), "theme", "n_spans")
    no_model = reg.where(F.col("model_uri").isNull()).select(F.lit("no_model").alias("issue"), "theme")
    default = reg.where(F.col("model_uri").isNotNull() & F.col("threshold").isNull()).select(
        F.lit("default_threshold").alias("issue"), "theme"
    )
    registered = no_model.unionByName(default).join(counts, "theme", "left").select(
        "issue", "theme", F.coalesce(F.col("n_spans"), F.lit(0)).alias("n_spans")
    )
    return unregistered.unionByName(registered).select("issue", "theme", F.col("n_spans").cast("long"))


def approx_score_quantiles_per_theme(
    spans: DataFrame, theme_models: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate score quantiles per theme (relative rank error 1/accuracy)."""
    themes = theme_models.where(F.col("model_uri").isNotNull()).select("theme")
    per = spans.join(themes, "theme", "left_semi").groupBy("theme").agg(
        F.percentile_approx(F.col("score").cast("double"), list(qs), accuracy).alias("_q")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select("theme", F.inline(F.arrays_zip(qarr.alias("q"), F.col("_q").alias("score"))))


def review_sample_per_theme(rows: DataFrame, k: int = 50, seed: int = 0) -> DataFrame:
    """A uniform sample of ``min(k, m)`` surviving rows per theme.

    Each row gets a pseudo-random rank from a hash of the seed and the row
    (copies differ by their copy index), so the sample is reproducible and
    independent of partitioning; the per-theme top-``k`` is reduced inside
    each task before the shuffle.
    """
    ident = [F.lit(seed)] + [F.col(c) for c in (KEY, "theme", "span_ord", "theme_text", "theme_start_char", "theme_end_char", "score", "copy_idx")]
    ranked = rows.withColumn("_r", F.xxhash64(*ident))
    w = Window.partitionBy("theme").orderBy("_r", KEY, "span_ord", "copy_idx")
    return (
        ranked.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= k)
        .select(KEY, "theme", "span_ord", "theme_text", "theme_start_char", "theme_end_char", F.col("score").cast("double"))
    )


def exclusion_hit_counts(spans: DataFrame, theme_models: DataFrame, phrases_df: DataFrame) -> DataFrame:
    """Per exclusion phrase: threshold-passing span rows it removes, and their themes."""
    passed = admission.filter_threshold(spans, theme_models).select("theme", F.lower("theme_text").alias("_lt"))
    ph = bounded_broadcast(phrases_df.select("phrase"))
    hits = passed.join(ph, F.col("_lt") == F.col("phrase"), "inner").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("theme").alias("themes")
    )
    return phrases_df.select("phrase").join(hits, "phrase", "left").select(
        "phrase",
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.col("themes"), F.lit(0)).cast("long").alias("themes"),
    )


def invalid_span_rates(checked: DataFrame) -> DataFrame:
    """Per theme and failure reason: invalid span rows and their share of the
    theme's rows.  ``checked`` holds span rows with ``invalid_reason``."""
    per = checked.groupBy("theme").agg(F.count(F.lit(1)).alias("_total"))
    bad = checked.where(F.col("invalid_reason").isNotNull()).groupBy("theme", "invalid_reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    return bad.join(per.select("theme", "_total"), "theme").select(
        "theme",
        F.col("invalid_reason").alias("reason"),
        F.col("n").cast("long"),
        (F.col("n") / F.col("_total")).alias("share"),
    )


def tenant_recommend_mix(classified: DataFrame, facts: DataFrame) -> DataFrame:
    """Per tenant and recommend label: surviving spans carrying it, and their
    share of the tenant's classified spans."""
    labelled = classified.where(F.col("recommend").isNotNull()).groupBy(KEY, "recommend").agg(
        F.count(F.lit(1)).alias("_n")
    )
    tenants = facts.where(F.col("up_id") > 0).select(KEY, "up_id").distinct()
    per = labelled.join(tenants, KEY).groupBy("up_id", "recommend").agg(F.sum("_n").cast("long").alias("spans"))
    total = F.sum("spans").over(Window.partitionBy("up_id"))
    return per.withColumn("share", F.col("spans") / total)


def latest_two_runs(spans: DataFrame) -> tuple[str | None, str | None]:
    """The last run of a span table and the one before it, by check date, then run id."""
    last = spans.groupBy("run_id").agg(F.max("pattern_check_date").alias("day")).orderBy(F.desc("day"), F.desc("run_id"))
    runs = [r.run_id for r in last.limit(2).collect()]
    after, before = [*runs, None, None][:2]
    return before, after


def compare_scoring_runs(spans: DataFrame, before: str | None, after: str | None) -> DataFrame:
    """Per theme: spans that two runs share, that only the first and that only the second
    has, and the shared ones' mean scores in both.

    A span is a place in a comment; of repeated rows the best score counts. Both runs
    are read in one pass and meet in one aggregation. Without a run ``before``, all spans
    are added.
    """
    place = ["comment_id", "comment_unique_key", "theme", "theme_start_char", "theme_end_char"]
    old, new = F.col("run_id").eqNullSafe(F.lit(before)), F.col("run_id").eqNullSafe(F.lit(after))
    score = F.col("score").cast("double")
    chosen = spans.where(F.col("run_id").isin([r for r in (before, after) if r is not None]))
    places = chosen.groupBy(*place).agg(
        F.max(old).alias("old"),
        F.max(new).alias("new"),
        F.max(F.when(old, score)).alias("old_score"),
        F.max(F.when(new, score)).alias("new_score"),
    )
    both = F.col("old") & F.col("new")
    return places.groupBy("theme").agg(
        F.count_if(both).alias("kept"),
        F.count_if(F.col("old") & ~F.col("new")).alias("removed"),
        F.count_if(F.col("new") & ~F.col("old")).alias("added"),
        F.avg(F.when(both, F.col("old_score"))).alias("score_before"),
        F.avg(F.when(both, F.col("new_score"))).alias("score_after"),
    )


def scoring_backlog(comments: DataFrame, facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per tenant: how many of its comments each run has scored, and how many wait.

    Comments without text, tenants without a positive id and ledger keys that are no
    tenant's comment count nowhere. Every tenant has a row for waiting comments, even if
    none wait.
    """
    keys = comments.where(F.col("cleaned_comment").isNotNull()).select("comment_unique_key").distinct()
    own = facts.where(F.col("up_id") > 0).select(F.col("up_id").cast("long"), "comment_unique_key").distinct()
    entries = ledger.groupBy("comment_unique_key", "run_id").agg(F.max("processed_at").alias("at"))
    scored = own.join(keys, "comment_unique_key", "left_semi").join(entries, "comment_unique_key", "left")
    # One pass counts each tenant's runs and, over all of them, its comments that no run has.
    counted = scored.groupingSets([["up_id", "run_id"], ["up_id"]], "up_id", "run_id").agg(
        F.grouping("run_id").alias("whole"), F.count("at").alias("scored"), F.count_if(F.col("at").isNull()).alias("waiting"), F.max("at").alias("at")
    )
    whole = F.col("whole") == 1
    return counted.where(whole | (F.col("scored") > 0)).select(
        "up_id",
        F.when(whole, "waiting").otherwise("scored").alias("state"),
        F.when(whole, "").otherwise(F.col("run_id")).alias("run_id"),
        F.when(whole, F.col("waiting")).otherwise(F.col("scored")).alias("comments"),
        F.when(~whole, F.col("at")).cast("timestamp_ntz").alias("last_scored_at"),
    )


def tenant_theme_benchmark(clean: DataFrame, comments: DataFrame, facts: DataFrame, theme_models: DataFrame) -> DataFrame:
    """Per tenant and theme with a model: the share of its comments that express the theme,
    the share over all tenants, and the tenant's place among them (1 is the largest share).

    A comment with facts for two tenants counts for both. Themes that no comment of a
    tenant expresses have a row with zeros.
    """
    keys = comments.where(F.col(TEXT).isNotNull()).select(KEY).distinct()
    own = facts.where(F.col("up_id") > 0).select(F.col("up_id").cast("long"), KEY).distinct().join(keys, KEY, "left_semi")
    found = own.join(relevant_by_comment_theme(clean), KEY).groupBy("up_id", "theme").agg(F.count("*").alias("found"))
    # The registry is small: it names the models a run loads.
    names = sorted({row.theme for row in theme_models.where(F.col("model_uri").isNotNull()).select("theme").collect()})
    tenants = own.groupBy("up_id").agg(F.count("*").alias("comments"))
    every = tenants.withColumn("theme", F.explode(F.array(*map(F.lit, names)).cast("array<string>")))
    counted = every.join(found, ["up_id", "theme"], "left").withColumn("with_theme", F.coalesce("found", F.lit(0)).cast("long"))
    # Totals are aggregated and joined back; only the places need a theme's tenants in order.
    overall = counted.groupBy("theme").agg((F.sum("with_theme") / F.sum("comments")).alias("overall_share"))
    shares = counted.withColumn("share", F.col("with_theme") / F.col("comments"))
    place = F.rank().over(Window.partitionBy("theme").orderBy(F.desc("share")))
    return shares.withColumn("place", place.cast("long")).join(bounded_broadcast(overall), "theme").select(
        "up_id", "theme", "comments", "with_theme", "share", "overall_share", "place"
    )


def seconds_between(start: F.Column, end: F.Column) -> F.Column:
    """Seconds from one local time to another as an exact decimal, in any session time zone."""
    units = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    passed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return sum((F.extract(F.lit(unit), passed) * seconds for unit, seconds in units.items()), F.lit(0)).cast("decimal(20,6)")


def run_latency(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Per scoring run: its comments, first and last entry, the seconds since the run before
    it, and how long its comments had waited since they were loaded.

    A comment waits from its first loading to its first entry in the ledger, so scoring it
    again adds no wait. Comments without a fact, or first loaded after that entry, have none.
    """
    entry = F.struct("processed_at", "run_id")
    keys = ledger.groupBy("run_id", KEY).agg(F.min("processed_at").alias("first"), F.max("processed_at").alias("last"))
    runs = keys.groupBy("run_id").agg(
        F.count("*").alias("comments"), F.min("first").alias("started_at"), F.max("last").alias("finished_at")
    )
    numbered = global_row_number(runs, [F.asc("started_at"), F.asc("run_id")], "place")
    previous = numbered.select((F.col("place") + 1).alias("place"), F.col("started_at").alias("previous"))

    loaded = facts.groupBy(KEY).agg(F.min("loaded_at").alias("loaded_at"))
    scored = ledger.groupBy(KEY).agg(F.min(entry).alias("entry")).select(KEY, "entry.*")
    wait = seconds_between(F.col("loaded_at"), F.col("processed_at"))
    waits = (
        scored.join(loaded, KEY)
        .where("loaded_at <= processed_at")
        .groupBy("run_id")
        .agg(F.count("*").alias("waits"), F.sum(wait).alias("waited"), F.max(wait).alias("longest"))
    )
    return numbered.join(previous, "place", "left").join(waits, "run_id", "left").select(
        "run_id",
        "comments",
        F.col("started_at").cast("timestamp_ntz"),
        F.col("finished_at").cast("timestamp_ntz"),
        seconds_between(F.col("previous"), F.col("started_at")).cast("double").alias("gap_seconds"),
        F.coalesce("waits", F.lit(0)).cast("long").alias("waits"),
        (F.col("waited").cast("double") / F.col("waits")).alias("mean_wait_seconds"),
        F.col("longest").cast("double").alias("longest_wait_seconds"),
    )
