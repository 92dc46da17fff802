"""Comments cut into segments by the themes of their spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themescope.schema import KEY, TEXT


def comment_segments(clean: DataFrame, comments: DataFrame, themes: list[str]) -> DataFrame:
    """Every comment with text as segments, each the longest stretch under one set of themes.

    ``clean`` holds distinct cleaned spans; those that are valid and survive count.
    ``themes`` names the themes that may occur. Each span opens its theme at its start and
    closes it at its end. Running sums of these changes along a comment tell which themes
    are open, so the work grows with the number of spans and not with their overlaps. Texts
    join last, once for each segment. Segments joined in order give back the text.
    """
    spans = clean.where((F.col("relevant_copies") > 0) & F.col("valid") & (F.col("theme_start_char") < F.col("theme_end_char")))
    change = F.struct(F.col("theme_start_char").alias("at"), F.lit(1).alias("step"))
    ends = [change, F.struct(F.col("theme_end_char").alias("at"), F.lit(-1).alias("step"))]
    ends.append(F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("step")))  # the text's first segment
    names = sorted(themes)
    steps = [F.sum(F.when(F.col("theme") == name, F.col("step")).otherwise(0)).alias(f"open{i}") for i, name in enumerate(names)]
    changes = spans.select(KEY, "theme", F.inline(F.array(*ends))).groupBy(KEY, "at").agg(F.count("*").alias("changes"), *steps)

    along = Window.partitionBy(KEY).orderBy("at")
    is_open = [F.when(F.sum(f"open{i}").over(along) > 0, F.lit(name)) for i, name in enumerate(names)]
    covered = changes.select(KEY, "at", F.array_compact(F.array(*is_open).cast("array<string>")).alias("themes"))
    cuts = covered.withColumn("before", F.lag("themes").over(along)).where(~F.col("themes").eqNullSafe(F.col("before")))
    cuts = cuts.select(KEY, "at", "themes", F.row_number().over(along).alias("segment"), F.lead("at").over(along).alias("next"))

    texts = comments.where(F.col(TEXT) != "").select(KEY, TEXT).distinct()  # rows of one key are copies
    start, length = F.coalesce("at", F.lit(0).cast("long")), F.length(TEXT).cast("long")
    end = F.coalesce("next", length)
    return (
        texts.join(cuts, KEY, "left")
        .where(start < length)  # the last span may close at the text's end
        .select(
            KEY,
            F.coalesce("segment", F.lit(1)).alias("segment"),
            start.alias("start_char"),
            end.alias("end_char"),
            F.col(TEXT).substr((start + 1).cast("int"), (end - start).cast("int")).alias("segment_text"),
            F.coalesce("themes", F.array().cast("array<string>")).alias("themes"),
        )
    )
