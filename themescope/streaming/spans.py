"""Span clean-up and admission counts over a stream of raw model output.

Both are stateless per row apart from the running counts: the theme
registry, the exclusion list and the comment texts are static tables joined
to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.operators import admission, cleanup
from themescope.operators.sizing import bounded_broadcast
from themescope.schema import SPAN_COLUMNS, TEXT
from themescope.streaming.sources import run_once

CLEAN_STREAM_COLUMNS = SPAN_COLUMNS + ["relevant"]


def admitted_flag(stream: DataFrame, theme_models: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``admitted``: score at least the theme's threshold and text not excluded."""
    lk = admission.theme_lookup(theme_models)
    ex = bounded_broadcast(phrases.select(F.col("phrase").alias("_ex_phrase")).distinct())
    j = stream.join(lk, F.col("theme") == F.col("_th_theme"), "left").join(
        ex, F.lower(F.col("theme_text")) == F.col("_ex_phrase"), "left"
    )
    threshold = F.coalesce(F.col("_th_threshold"), F.lit(0.5))
    ok = admission.passes_threshold(F.col("score"), threshold) & F.col("_ex_phrase").isNull()
    return j.withColumn("admitted", ok).drop("_th_theme", "_th_ord", "_th_threshold", "_ex_phrase")


def clean_span_stream(
    stream: DataFrame, comments: DataFrame, theme_models: DataFrame, phrases: DataFrame, text_col: str = TEXT
) -> DataFrame:
    """Admission, emoji flag, validation and repair of each arriving span row."""
    adm = admitted_flag(stream, theme_models, phrases).where(F.col("admitted")).drop("admitted")
    flagged = cleanup.flag_emoji(adm)
    checked = cleanup.with_validity(cleanup.attach_text(flagged, comments, text_col))
    repaired = cleanup.repair_valid(checked)
    return repaired.select(
        *[F.col(c).cast("double") if c == "score" else F.col(c) for c in SPAN_COLUMNS], "relevant"
    )


def run_span_cleanup(
    stream: DataFrame,
    comments: DataFrame,
    theme_models: DataFrame,
    phrases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Run the clean-up into a Parquet file sink (exactly-once through its
    commit log) and return the sink's committed rows."""
    cleaned = clean_span_stream(stream, comments, theme_models, phrases)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    run_once(writer.outputMode("append"), trigger)
    return stream.sparkSession.read.parquet(output)


def admitted_counts(stream: DataFrame, theme_models: DataFrame, phrases: DataFrame) -> DataFrame:
    """Running per-theme counts of emitted and admitted rows (stateful)."""
    flagged = admitted_flag(stream, theme_models, phrases)
    return flagged.groupBy("theme").agg(
        F.count(F.lit(1)).cast("long").alias("emitted"),
        F.sum(F.col("admitted").cast("long")).cast("long").alias("admitted"),
    )


def run_admitted_counts(
    stream: DataFrame,
    theme_models: DataFrame,
    phrases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Maintain the counts in ``output``.

    The aggregation state lives in the checkpoint; each micro-batch replaces
    the output with the complete current counts, so replaying a batch after
    a failure rewrites the same table instead of adding to it.
    """
    counts = admitted_counts(stream, theme_models, phrases)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    run_once(writer, trigger)
    return stream.sparkSession.read.parquet(output)
