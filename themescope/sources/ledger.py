"""The run ledger: which comments earlier runs already scored.

Entries of a run are written to that run's own folder after the run's output
exists.  Writing a run's folder again replaces it, so a restarted run neither
loses nor repeats entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themescope.schema import KEY
from themescope.sources.files import list_files

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)


class RunLedger:
    """A ledger folder (``run_id=R/`` per run) plus optional older entries."""

    def __init__(self, spark: SparkSession, folder: str, base: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.base = base

    def entries(self) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(self.base.select("run_id", KEY, F.col("processed_at").cast("timestamp_ntz")))
        if list_files(self.spark, self.folder, recursive=True):
            stored = self.spark.read.schema(
                T.StructType([LEDGER_SCHEMA["comment_unique_key"], LEDGER_SCHEMA["processed_at"]])
            ).parquet(f"{self.folder}/run_id=*")
            parts.append(
                stored.select(
                    F.regexp_extract(F.col("_metadata.file_path"), r"run_id=([^/]+)/", 1).alias("run_id"),
                    KEY,
                    "processed_at",
                )
            )
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def record(self, run_id: str, rows: DataFrame, at: dt.datetime | None = None) -> str:
        """Record the distinct keys of ``rows`` as scored by ``run_id``."""
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        path = f"{self.folder}/run_id={run_id}"
        rows.select(KEY).distinct().withColumn("processed_at", F.lit(at).cast("timestamp_ntz")).write.mode(
            "overwrite"
        ).parquet(path)
        return path
