"""Admission of raw model output: per-theme thresholds and the exclusion list.

Both filters see the raw span, before any boundary repair, so a span such as
``good,`` passes an exclusion list holding ``good`` and is trimmed later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.operators.sizing import bounded_broadcast
from themescope.sources.config import effective_threshold


def theme_lookup(theme_models: DataFrame) -> DataFrame:
    """theme -> (theme_ord, threshold), one row per registry row, size-checked."""
    return bounded_broadcast(
        theme_models.select(
            F.col("theme").alias("_th_theme"),
            F.col("theme_ord").cast("int").alias("_th_ord"),
            effective_threshold(F.col("threshold")).alias("_th_threshold"),
        )
    )


def with_theme_info(spans: DataFrame, theme_models: DataFrame) -> DataFrame:
    """Add ``theme_ord`` and effective ``threshold`` from the registry (left join)."""
    lk = theme_lookup(theme_models)
    joined = spans.join(lk, F.col("theme") == F.col("_th_theme"), "left")
    return joined.withColumn("theme_ord", F.col("_th_ord")).withColumn(
        "threshold", F.coalesce(F.col("_th_threshold"), effective_threshold(F.lit(None)))
    ).drop("_th_theme", "_th_ord", "_th_threshold")


def passes_threshold(score: F.Column, threshold: F.Column) -> F.Column:
    """Inclusive threshold test on the score widened exactly to double."""
    return score.cast("double") >= threshold


def filter_threshold(spans: DataFrame, theme_models: DataFrame) -> DataFrame:
    """Keep spans whose score reaches their theme's threshold (default 0.5).

    The single-precision score is widened to double without rounding, so a
    float 0.9 falls just below a 0.9 threshold while a float 0.5 passes 0.5.
    """
    lk = theme_lookup(theme_models)
    joined = spans.join(lk, F.col("theme") == F.col("_th_theme"), "left")
    threshold = F.coalesce(F.col("_th_threshold"), effective_threshold(F.lit(None)))
    return (
        joined.where(passes_threshold(F.col("score"), threshold))
        .drop("_th_theme", "_th_ord", "_th_threshold")
        .withColumn("score", F.col("score").cast("double"))
    )


def filter_exclusions(spans: DataFrame, phrases: DataFrame) -> DataFrame:
    """Drop spans whose whole lower-cased (untrimmed) text is an exclusion phrase."""
    ex = bounded_broadcast(phrases.select(F.col("phrase").alias("_ex_phrase")))
    return spans.join(ex, F.lower(F.col("theme_text")) == F.col("_ex_phrase"), "left_anti").withColumn(
        "score", F.col("score").cast("double")
    )


def admit_spans(
    spans: DataFrame,
    theme_models: DataFrame,
    phrases: DataFrame,
    check_date: dt.date | None = None,
) -> DataFrame:
    """Raw emissions to span rows: threshold, exclusions, ``relevant`` and check date."""
    check_date = check_date or dt.date.today()
    admitted = filter_exclusions(filter_threshold(spans, theme_models), phrases)
    return admitted.withColumn("relevant", F.lit(1).cast("long")).withColumn(
        "pattern_check_date", F.lit(check_date.strftime("%Y-%m-%d"))
    )
