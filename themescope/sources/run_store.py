"""Scoring runs whose spans and scored comments are published as one step.

A run writes both tables into a folder of its own attempt. An empty marker file, made
last, publishes the attempt: creating a file either happens or doesn't on any file
system, so readers see both tables or neither. A later attempt of the same run takes the
place of the earlier one. Attempts that stopped half-way are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themescope.schema import KEY
from themescope.sources.files import create_empty_file, list_folders, file_exists
from themescope.sources.ledger import LEDGER_SCHEMA

MARKER = "_PUBLISHED"


class RunStore:
    """The runs under ``root``, plus older ledger entries kept elsewhere (``base``)."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _published(self) -> dict[str, str]:
        """The folder of each run's latest published attempt."""
        latest = {}
        for run in list_folders(self.spark, self.root):
            attempts = [a for a in list_folders(self.spark, run) if file_exists(self.spark, f"{a}/{MARKER}")]
            if attempts:
                latest[run.rsplit("run_id=", 1)[-1]] = max(attempts)
        return latest

    def spans(self, run_id: str) -> DataFrame:
        """What a run has written."""
        return self.spark.read.parquet(f"{self._published()[run_id]}/spans")

    def ledger(self) -> DataFrame:
        """``run_id, comment_unique_key, processed_at`` of every comment scored so far."""
        folders = [f"{attempt}/ledger" for attempt in self._published().values()]
        stored = self.spark.read.schema(LEDGER_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], LEDGER_SCHEMA)
        if self.base is None:
            return stored
        return stored.unionByName(self.base.select("run_id", KEY, F.col("processed_at").cast("timestamp_ntz")))

    def publish(self, run_id: str, spans: DataFrame, scored: DataFrame, at: dt.datetime | None = None) -> None:
        """Replace a run's output by ``spans`` and its ledger entries by the keys of ``scored``.

        A repeated run keeps the time of its first entries.
        """
        before = self._published().get(run_id)
        if before is not None and at is None:
            at = self.spark.read.parquet(f"{before}/ledger").agg(F.min("processed_at")).first()[0]
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        attempt = f"{self.root}/run_id={run_id}/attempt={now:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        spans.write.parquet(f"{attempt}/spans")
        entries = scored.select(F.lit(run_id).alias("run_id"), KEY).distinct()
        entries.withColumn("processed_at", F.lit(at or now).cast("timestamp_ntz")).write.parquet(f"{attempt}/ledger")
        create_empty_file(self.spark, f"{attempt}/{MARKER}")
