"""Small-table builders shared by the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from themescope.schema import RAW_SPAN_SCHEMA

THEMES_SCHEMA = T.StructType(
    [
        T.StructField("theme", T.StringType()),
        T.StructField("theme_ord", T.IntegerType()),
        T.StructField("model_uri", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def themes(spark, rows):
    """rows: (theme, theme_ord, threshold); every theme gets a model location."""
    return spark.createDataFrame([(t, o, f"models://{t}", th) for t, o, th in rows], THEMES_SCHEMA)


def comments(spark, rows):
    return spark.createDataFrame(rows, "comment_unique_key string, cleaned_comment string")


def spans(spark, rows):
    """rows: (key, theme, span_ord, text, start, end[, score])."""
    full = []
    for r in rows:
        key, theme, ordv, text, s, e = r[:6]
        score = r[6] if len(r) > 6 else 0.99
        full.append((key, theme, ordv, text, s, e, 0, 1, score))
    return spark.createDataFrame(full, RAW_SPAN_SCHEMA)


def phrases(spark, items):
    return spark.createDataFrame([(p,) for p in items], "phrase string")
