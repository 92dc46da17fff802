"""Per-span clean-up: emoji flag, validation against the comment, boundary repair.

All three are column expressions evaluated in the JVM.  The comment text is
joined on the comment key after collapsing repeated comment rows, and only
the columns these steps need travel with the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.functions.emoji import contains_emoji
from themescope.schema import ABSORBED_MARKS, INPUT_KEY, KEY, TEXT, TRIM_CHARS

TEXT_COL = "_comment_text"

# Hash of the text a span was found in, for spans that know it.
TEXT_ID = "_text_id"


def text_keys(spans: DataFrame, comments: DataFrame) -> list[str]:
    """Columns that tell the text of a span: its comment's key and, where both sides know
    it, the text's hash or else the key of the input row."""
    own = next((c for c in (TEXT_ID, INPUT_KEY) if c in spans.columns and c in comments.columns), None)
    return [KEY, own] if own else [KEY]


def attach_text(spans: DataFrame, comments: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Left-join each span to its comment's text as ``_comment_text``.

    Several texts may share a grouping key; a span then gets the text it was found
    in, known by ``text_keys``. Rows sharing these are copies of one comment; they are
    partitioned by them first, so texts are shuffled once for the ``distinct`` and the join.
    """
    on = text_keys(spans, comments)
    texts = comments.select(*on, F.col(text_col).alias(TEXT_COL)).repartition(*on).distinct()
    return spans.join(texts, on, "left")


def flag_emoji(spans: DataFrame) -> DataFrame:
    """``relevant = 0`` when any code point of ``theme_text`` is an emoji."""
    current = F.col("relevant") if "relevant" in spans.columns else F.lit(1).cast("long")
    return spans.withColumn(
        "relevant",
        F.when(F.coalesce(contains_emoji(F.col("theme_text")), F.lit(False)), F.lit(0).cast("long")).otherwise(
            current.cast("long")
        ),
    )


def _offsets_ok(text: F.Column) -> F.Column:
    s, e = F.col("theme_start_char"), F.col("theme_end_char")
    return (s >= 0) & (s <= e) & (e <= F.length(text))


def _slice(text: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """Code points ``[start, end)`` of ``text`` (0-based, half-open)."""
    return text.substr((start + 1).cast("int"), (end - start).cast("int"))


def invalid_reason(text: F.Column) -> F.Column:
    """Why a span fails validation, or NULL when it is valid."""
    s, e = F.col("theme_start_char"), F.col("theme_end_char")
    return (
        F.when(text.isNull(), F.lit("missing_comment"))
        .when(~_offsets_ok(text), F.lit("bad_offsets"))
        .when(~F.col("theme_text").eqNullSafe(_slice(text, s, e)), F.lit("text_mismatch"))
    )


def with_validity(spans: DataFrame) -> DataFrame:
    """Add ``valid`` (and ``invalid_reason``) to spans carrying ``_comment_text``."""
    reason = invalid_reason(F.col(TEXT_COL))
    return spans.withColumn("invalid_reason", reason).withColumn("valid", F.col("invalid_reason").isNull())


def validate_spans(spans: DataFrame, comments: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Every span with ``valid``: offsets inside the text and the slice equal to the text."""
    return with_validity(attach_text(spans, comments, text_col)).drop(TEXT_COL, "invalid_reason")


def quarantine_invalid_spans(spans: DataFrame, comments: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Only the invalid spans, with the first reason that applies."""
    checked = with_validity(attach_text(spans, comments, text_col))
    return checked.where(~F.col("valid")).withColumnRenamed("invalid_reason", "reason").drop(TEXT_COL, "valid")


def repaired_end(text: F.Column) -> F.Column:
    """End offset after trimming trailing punctuation and taking in one '!' or '?'.

    Only the end moves.  Trimming stops at the start, and a mark is absorbed
    only when nothing was trimmed, so the repair is applied exactly once.
    """
    s, e = F.col("theme_start_char"), F.col("theme_end_char")
    trimmed_end = s + F.length(F.rtrim(_slice(text, s, e), F.lit(TRIM_CHARS)))
    following = text.substr((e + 1).cast("int"), F.lit(1))
    absorb = (trimmed_end == e) & (e < F.length(text)) & following.isin(*ABSORBED_MARKS)
    return F.when(absorb, e + 1).otherwise(trimmed_end)


def repair_valid(spans: DataFrame) -> DataFrame:
    """Repair spans marked ``valid`` (needs ``_comment_text``); others stay as they are."""
    text = F.col(TEXT_COL)
    new_end = repaired_end(text)
    ended = spans.withColumn("_new_end", F.when(F.col("valid"), new_end).otherwise(F.col("theme_end_char")))
    return ended.withColumns(
        {
            "theme_text": F.when(F.col("valid"), _slice(text, F.col("theme_start_char"), F.col("_new_end"))).otherwise(
                F.col("theme_text")
            ),
            "theme_end_char": F.col("_new_end"),
        }
    ).drop("_new_end")


def repair_boundaries(spans: DataFrame, comments: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Validate each span against its comment, then repair the valid ones."""
    checked = with_validity(attach_text(spans, comments, text_col))
    return repair_valid(checked).drop(TEXT_COL, "valid", "invalid_reason")
