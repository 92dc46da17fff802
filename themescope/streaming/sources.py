"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from themescope.sources.files import is_folder


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path`` as a stream, be it one file or a folder of part files."""
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema, "*", max_files_per_trigger)
    folder, name = path.rsplit("/", 1)
    return parquet_stream(spark, folder, schema, name, max_files_per_trigger)


def run_once(writer, trigger: dict | None = None):
    """Start a configured ``DataStreamWriter``; with the default trigger it
    drains what is available and stops."""
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return q
