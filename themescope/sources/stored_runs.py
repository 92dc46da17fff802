"""The stored span files of many scoring runs as one table.

Runs write their spans under ``run_id=R/``, as Parquet or CSV, and the columns of the files
vary: their order differs, some hold columns of their own, and some lack the recommend
label or have no columns at all.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themescope.sources import files

# Text columns that are never NULL are marked so: a CSV file's empty cell is an empty text there.
STORED_SPANS = T.StructType(
    [
        T.StructField("span_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("comment_id", T.LongType()),
        T.StructField("comment_unique_key", T.StringType(), nullable=False),
        T.StructField("cleaned_comment", T.StringType(), nullable=False),
        T.StructField("theme", T.StringType(), nullable=False),
        T.StructField("theme_text", T.StringType(), nullable=False),
        T.StructField("theme_start_char", T.LongType()),
        T.StructField("theme_end_char", T.LongType()),
        T.StructField("theme_start_token", T.LongType()),
        T.StructField("theme_end_token", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("relevant", T.LongType()),
        T.StructField("pattern_check_date", T.StringType(), nullable=False),
        T.StructField("recommend", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)
RUN = "run_id"


def _as_field(table: DataFrame, field: T.StructField, from_csv: bool) -> F.Column:
    if field.name not in table.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(field.name)
    if from_csv and not field.nullable:
        value = F.coalesce(value, F.lit(""))
    if from_csv and isinstance(field.dataType, T.LongType):
        value = value.cast("decimal(38,6)")  # whole numbers may be written as 1.0
    return value.cast(field.dataType).alias(field.name)


def _run_of_file() -> F.Column:
    """The run whose folder a scanned row's file lies in."""
    folder = F.regexp_extract(files.source_file(), r".*/run_id=([^/]+)/", 1)
    return F.url_decode(F.regexp_replace(folder, r"\+", "%2B")).alias(RUN)


def scan_stored_runs(spark: SparkSession, root: str, schema: T.StructType = STORED_SPANS) -> DataFrame:
    """Every span in the Parquet and CSV files below ``root``'s run folders.

    Columns go by name; one that a file lacks is NULL. The run is that of the folder.
    Folders and files whose names begin with ``_`` or ``.`` are left out.
    """
    found = [p for p in files.list_files(spark, root, recursive=True) if "/run_id=" in p]
    found = [p for p in found if not any(part.startswith(("_", ".")) for part in p.rsplit("/run_id=", 1)[1].split("/"))]
    parquet = files.scan_parquet_by_schema(spark, [p for p in found if p.lower().endswith(files.PARQUET_EXTS)])
    csv = files.scan_csv_by_name(spark, [p for p in found if p.lower().endswith(files.CSV_EXTS)])
    out = spark.createDataFrame([], T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
    for table, from_csv in [*((t, False) for t in parquet), *((t, True) for t in csv)]:
        if table.columns:
            columns = [_run_of_file() if f.name == RUN else _as_field(table, f, from_csv) for f in schema]
            out = out.unionByName(table.select(*columns))
    return out


def _runs(spark: SparkSession, root: str) -> dict[str, str]:
    """The run folders directly under ``root``, by run."""
    folders = [f for f in files.list_folders(spark, root) if "/run_id=" in f]
    return {unquote(f.rsplit("/run_id=", 1)[1]): f for f in folders}


def consolidate_runs(spark: SparkSession, root: str, table_path: str, schema: T.StructType = STORED_SPANS) -> DataFrame:
    """Take all runs stored under ``root`` into the table at ``table_path``; return the table.

    The table keeps runs apart, so taking a run in again replaces its rows and no others. A
    run that no longer has spans loses its earlier rows.
    """
    rows = scan_stored_runs(spark, root, schema)
    again = {run: folder for run, folder in _runs(spark, table_path).items() if run in _runs(spark, root)}
    filled = {row[RUN] for row in rows.select(RUN).distinct().collect()} if again else set()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(table_path)
    for run, folder in again.items():
        if run not in filled:
            rows.drop(RUN).limit(0).write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(table_path).select(*rows.columns)
