"""Each tenant's newest-n comments, kept current as fact rows arrive.

Fact rows arrive in loading order, so a row posted long ago can arrive late;
it enters its tenant's selection whenever its date ranks it in.  Every
micro-batch derives a new immutable selection version from the previous
version and the batch's rows (a distributed per-tenant top-n), written to
``v=<batch id>``.  A replayed batch rewrites its own version from the
version before it, so restarts give the same final selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themescope.operators import selection
from themescope.schema import KEY, TEXT
from themescope.sources.files import list_files
from themescope.streaming.sources import run_once

SELECTION_SCHEMA = T.StructType(
    [
        T.StructField("up_id", T.LongType()),
        T.StructField(KEY, T.StringType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField(TEXT, T.StringType()),
    ]
)


def _versions(spark, output: str) -> list[int]:
    seen = set()
    for p in list_files(spark, output, recursive=True):
        part = [s for s in p.split("/") if s.startswith("v=")]
        if part:
            seen.add(int(part[-1][2:]))
    return sorted(seen)


def read_selection(spark, output: str, before: int | None = None) -> DataFrame:
    """The latest selection version (below ``before`` when given)."""
    versions = [v for v in _versions(spark, output) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], SELECTION_SCHEMA)
    return spark.read.schema(SELECTION_SCHEMA).parquet(f"{output}/v={versions[-1]:012d}")


def candidate_rows(facts_stream: DataFrame, comments: DataFrame) -> DataFrame:
    """Arriving fact rows of positive tenants joined to comments with text."""
    f = facts_stream.where(F.col("up_id") > 0)
    c = comments.where(F.col(TEXT).isNotNull()).select(KEY, TEXT)
    return f.join(c, KEY, "inner").select(
        F.col("up_id").cast("long"), KEY, F.to_date("posted_date").alias("posted_date"), TEXT
    )


def run_latest_comments(
    facts_stream: DataFrame,
    comments: DataFrame,
    output: str,
    checkpoint: str,
    n: int = selection.DEFAULT_N,
    trigger: dict | None = None,
) -> DataFrame:
    spark = facts_stream.sparkSession
    rows = candidate_rows(facts_stream, comments)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = read_selection(spark, output, before=batch_id)
        merged = prev.unionByName(batch.select(*SELECTION_SCHEMA.fieldNames()))
        top = selection._top_n_per_group(merged, "up_id", n)
        top.write.mode("overwrite").parquet(f"{output}/v={batch_id:012d}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    run_once(writer, trigger)
    return read_selection(spark, output)
