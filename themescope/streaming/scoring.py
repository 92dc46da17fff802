"""Scoring comment files as they land, each comment once.

Each micro-batch drops comments the ledger says were already scored, scores
the rest with every theme model, runs the whole clean-up and classification,
writes its output to ``batch=<id>`` and then records its keys in the ledger
under its own run id.  A replayed batch ignores its own earlier entries and
rewrites the same folder, so nothing is lost or scored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.plans.runs import CrossTheme, score_comments
from themescope.schema import KEY, TEXT
from themescope.sources.files import list_files
from themescope.sources.ledger import RunLedger
from themescope.streaming.sources import run_once


def run_comment_scoring(
    comment_stream: DataFrame,
    theme_models: DataFrame,
    phrases: DataFrame,
    factory,
    output: str,
    checkpoint: str,
    ledger_dir: str,
    text_col: str = TEXT,
    cross: CrossTheme | None = None,
    classifier=None,
    trigger: dict | None = None,
) -> DataFrame:
    spark = comment_stream.sparkSession
    ledger = RunLedger(spark, ledger_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        done = ledger.entries().where(F.col("run_id") != run_id).select(KEY).distinct()
        fresh = batch.join(done, KEY, "left_anti")
        scored = score_comments(fresh, theme_models, phrases, factory, text_col, dt.date.today(), cross, classifier)
        scored.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")
        ledger.record(run_id, fresh)

    writer = comment_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score_batch)
    run_once(writer, trigger)
    if not list_files(spark, output, recursive=True):  # no batch yet: an empty table like those of the batches
        nothing = spark.createDataFrame([], comment_stream.schema)
        return score_comments(nothing, theme_models, phrases, factory, text_col, dt.date.today(), cross, classifier).withColumn("batch", F.lit(0))
    return spark.read.parquet(output)
