"""Theme registry and exclusion list.

The theme registry decides which span models run, in which order (the order
also breaks ties between themes) and each theme's minimum score.  The
exclusion list holds lower-cased phrases that disqualify a span outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themescope.functions.text import phrase_key
from themescope.schema import DEFAULT_THRESHOLD
from themescope.sources.files import file_exists

PHRASE_SCHEMA = T.StructType([T.StructField("phrase", T.StringType())])


def effective_threshold(threshold: F.Column) -> F.Column:
    """A theme's minimum score; a missing threshold means the default 0.5."""
    return F.coalesce(threshold.cast("double"), F.lit(DEFAULT_THRESHOLD))


def load_themes(theme_models: DataFrame) -> DataFrame:
    """Themes that run: rows with a model, with their effective threshold.

    Registry rows without a model never run, even when they carry a threshold.
    """
    return theme_models.where(F.col("model_uri").isNotNull()).select(
        "theme",
        F.col("theme_ord").cast("int").alias("theme_ord"),
        "model_uri",
        effective_threshold(F.col("threshold")).alias("threshold"),
    )


def load_themes_json(spark: SparkSession, models_json: str, thresholds_json: str | None = None) -> DataFrame:
    """Build the theme registry from a model map and a threshold map (JSON files).

    The model map's key order is the model order.  A model entry is either a
    location string or an object with ``bucket`` and ``key``.
    """
    models = spark.read.text(models_json, wholetext=True)
    entries = models.select(
        F.posexplode(F.json_object_keys("value")).alias("theme_ord", "theme"),
        F.from_json("value", "map<string,string>").alias("m"),
    )
    loc = F.element_at(F.col("m"), F.col("theme"))
    bucket = F.get_json_object(loc, "$.bucket")
    key = F.get_json_object(loc, "$.key")
    model_uri = F.when(bucket.isNotNull() & key.isNotNull(), F.concat(F.lit("s3://"), bucket, F.lit("/"), key)).otherwise(loc)
    themes = entries.select("theme", F.col("theme_ord").cast("int").alias("theme_ord"), model_uri.alias("model_uri"))
    if thresholds_json:
        th = spark.read.text(thresholds_json, wholetext=True).select(
            F.explode(F.from_json("value", "map<string,double>")).alias("theme", "threshold")
        )
        themes = themes.join(th, "theme", "left")
    else:
        themes = themes.withColumn("threshold", F.lit(None).cast("double"))
    return themes.select("theme", "theme_ord", "model_uri", effective_threshold(F.col("threshold")).alias("threshold"))


def exclusions_from_lines(lines: DataFrame, column: str = "raw_line") -> DataFrame:
    """The exclusion set from the lines of an exclusion file.

    Each line is stripped of white space at both ends and lower-cased; blank
    lines are dropped and duplicates collapse to one phrase.
    """
    phrase = phrase_key(F.col(column))
    return lines.select(phrase.alias("phrase")).where(F.col("phrase") != "").distinct()


def load_exclusions_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Read an exclusion list from a UTF-8 text file; no path or no file gives none."""
    if not path or not file_exists(spark, path):
        return spark.createDataFrame([], PHRASE_SCHEMA)
    return exclusions_from_lines(spark.read.text(path), "value")
