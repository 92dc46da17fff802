"""The span clean-up chain.

Raw model output -> admission (threshold, exclusion list) -> emoji flag ->
validation against the comment -> boundary repair -> same-theme suppression
(optionally cross-theme suppression with k-NN relabelling) -> classification.

The chain runs on *distinct* span rows with a ``copies`` count.  Copies share
every decision except suppression among themselves, which is settled by a
rule (all but the first copy lose when copies are near-duplicates), so the
pair join never sees them.  Aggregating reports read the distinct table and
weight by copies; row outputs expand it at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from themescope.functions.emoji import contains_emoji
from themescope.operators import admission, cleanup
from themescope.operators.ordering import collapse_copies, distinct_spans, expand_copies
from themescope.operators.overlap import (
    distinct_near_duplicates,
    suppression_flags,
    with_text_features,
)
from themescope.schema import SPAN_COLUMNS, TEXT
from themescope.session import cut_lineage

CLEAN_COLUMNS = SPAN_COLUMNS + ["relevant"]


def admitted_distinct(spans: DataFrame, theme_models: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct raw span rows (with ``copies``) that pass threshold and exclusions.

    Only admitted rows are shuffled. Everything after admission runs once per distinct row.
    """
    return collapse_copies(admission.filter_exclusions(admission.filter_threshold(spans, theme_models), phrases))


def analyse_distinct(
    d: DataFrame,
    comments: DataFrame,
    theme_models: DataFrame,
    text_col: str = TEXT,
    materialize: bool = True,
    keep_pairs: bool = False,
    **pair_kw,
) -> tuple[DataFrame, DataFrame]:
    """Emoji flag, validation, repair and the suppression analysis of distinct
    admitted spans (one row per distinct row, with ``copies``).

    Returns ``(flags, near)``: the spans (repaired) with ``emoji``, ``valid``,
    ``repaired``, ``d_ord``, ``first_pos``, text features and the flags
    ``lost_same``, ``lost_cross``, ``self_dup``; and the near-duplicate pairs
    of distinct spans.  Columns other than the span columns (for example
    input columns carried along) take part in the emission-order tiebreak.
    ``keep_pairs`` writes the pairs once, for callers that read them again.
    """
    carried = [c for c in d.columns if c not in SPAN_COLUMNS + ["copies"]]
    d = d.withColumns(
        {
            "emoji": F.coalesce(contains_emoji(F.col("theme_text")), F.lit(False)),
            "_raw_end": F.col("theme_end_char"),
            "_raw_text": F.col("theme_text"),
        }
    )
    d = cleanup.with_validity(cleanup.attach_text(d, comments, text_col))
    d = cleanup.repair_valid(d).drop(cleanup.TEXT_COL, "invalid_reason")
    d = d.withColumn("repaired", F.col("valid") & (F.col("theme_end_char") != F.col("_raw_end")))
    d = distinct_spans(d, theme_models, extra_tiebreak=["_raw_text", "_raw_end"] + carried, collapsed=True)
    d = with_text_features(d)
    if materialize:
        d = cut_lineage(d, "distinct-spans")
    near = distinct_near_duplicates(d, **pair_kw)
    if keep_pairs:
        near = cut_lineage(near, "near-duplicates")
    return suppression_flags(d, near), near


def cleaned_distinct(
    spans: DataFrame,
    comments: DataFrame,
    theme_models: DataFrame,
    phrases: DataFrame,
    text_col: str = TEXT,
    materialize: bool = True,
    **pair_kw,
) -> tuple[DataFrame, DataFrame]:
    """Admission of raw spans followed by ``analyse_distinct``."""
    d = admitted_distinct(spans, theme_models, phrases)
    return analyse_distinct(d, comments, theme_models, text_col, materialize, **pair_kw)


def relevant_copies(cross: bool = False) -> F.Column:
    """How many of a distinct span's copies end with ``relevant = 1``."""
    lost = F.col("lost_same") | F.col("lost_cross") if cross else F.col("lost_same")
    return (
        F.when(F.col("emoji") | lost, F.lit(0))
        .when(F.col("self_dup"), F.lit(1))
        .otherwise(F.col("copies"))
        .cast("long")
    )


def clean_scored_distinct(spans, comments, theme_models, phrases, text_col: str = TEXT, **kw) -> DataFrame:
    """Distinct cleaned spans with ``relevant_copies`` (the weight for reports)."""
    d, _ = cleaned_distinct(spans, comments, theme_models, phrases, text_col, **kw)
    return d.withColumn("relevant_copies", relevant_copies())


def expand_relevant(d: DataFrame, cross: bool = False) -> DataFrame:
    """One row per copy with its final ``relevant``."""
    rows = expand_copies(d)
    lost = F.col("lost_same") | ((F.col("copy_idx") > 1) & F.col("self_dup"))
    if cross:
        lost = lost | F.col("lost_cross")
    return rows.withColumn("relevant", F.when(F.col("emoji") | lost, 0).otherwise(1).cast("long"))


def clean_scored_spans(
    spans: DataFrame,
    comments: DataFrame,
    theme_models: DataFrame,
    phrases: DataFrame,
    text_col: str = TEXT,
    observation: Observation | None = None,
    **kw,
) -> DataFrame:
    """The standard clean-up: one row per admitted span row, ``relevant`` 0 or 1.

    Invalid spans are kept unchanged; the row count equals the admitted count.
    ``observation`` receives both counts (``admitted``, ``invalid``) as the result is
    computed.
    """
    d, _ = cleaned_distinct(spans, comments, theme_models, phrases, text_col, **kw)
    if observation is not None:
        invalid = F.sum(F.when(~F.col("valid"), F.col("copies")).otherwise(0))
        d = d.observe(observation, F.sum("copies").alias("admitted"), invalid.alias("invalid"))
    return expand_relevant(d).select(*CLEAN_COLUMNS)


def stage_metrics(spans: DataFrame, comments: DataFrame, theme_models: DataFrame, phrases: DataFrame, **kw) -> DataFrame:
    """Per theme with a model: rows emitted, admitted, flagged, invalid, repaired,
    suppressed and finally relevant."""
    d = clean_scored_distinct(spans, comments, theme_models, phrases, **kw)
    w = F.col("copies")
    per_theme = d.groupBy("theme").agg(
        F.sum(w).alias("admitted"),
        F.sum(F.when(F.col("emoji"), w).otherwise(0)).alias("emoji"),
        F.sum(F.when(~F.col("valid"), w).otherwise(0)).alias("invalid"),
        F.sum(F.when(F.col("repaired"), w).otherwise(0)).alias("repaired"),
        F.sum(F.when(~F.col("emoji"), w).otherwise(0) - F.col("relevant_copies")).alias("suppressed"),
        F.sum("relevant_copies").alias("relevant"),
    )
    emitted = spans.groupBy("theme").agg(F.count(F.lit(1)).alias("emitted"))
    themes = theme_models.where(F.col("model_uri").isNotNull()).select("theme")
    out = themes.join(emitted, "theme", "left").join(per_theme, "theme", "left")
    cols = ["emitted", "admitted", "emoji", "invalid", "repaired", "suppressed", "relevant"]
    return out.select("theme", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
