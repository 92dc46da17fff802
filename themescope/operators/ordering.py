"""Emission order of spans within a comment, with repeated rows collapsed.

A comment's spans are ordered by the model order of their theme, then the
model's own span order.  That order breaks every suppression tie, so it is
made explicit here instead of relying on the order rows happen to arrive in.

Exact copies of a span row (repeated comments, repeated model output) are
collapsed into one *distinct span* with a ``copies`` count before anything
per-comment happens.  Per-comment windows and pair joins then run over
distinct spans only, and rows are expanded again at the very end.  A group of
copies therefore never turns into a quadratic pair list or one giant sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themescope.operators.sizing import bounded_broadcast
from themescope.schema import KEY, TEXT_ORD

# Columns that order distinct spans inside one comment after the emission
# order proper; they only make the order total and deterministic.
TIEBREAK = [
    "theme_text",
    "theme_start_char",
    "theme_end_char",
    "theme_start_token",
    "theme_end_token",
    "score",
]

# Rows generated from one distinct span by a single task; larger groups of
# copies are split into chunks that are spread over tasks first.
EXPAND_CHUNK = 100_000


def collapse_copies(spans: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """One row per distinct row, with ``copies`` (summed if already present).

    Rows are partitioned by the columns ``by``, which the next join or window needs too,
    so they are shuffled once for both.
    """
    cols = [c for c in spans.columns if c != "copies"]
    weight = F.col("copies") if "copies" in spans.columns else F.lit(1).cast("long")
    return spans.repartition(*by).groupBy(*cols).agg(F.sum(weight).cast("long").alias("copies"))


def order_columns(extra_tiebreak: list[str] | None = None, several_texts: bool = False) -> list[F.Column]:
    """Model order, then (``several_texts``) the order of the texts under one key, then span order."""
    cols = [F.asc_nulls_last("theme_ord"), F.asc("theme"), *([F.asc(TEXT_ORD)] if several_texts else []), F.asc("span_ord")]
    cols += [F.asc_nulls_first(c) for c in TIEBREAK + list(extra_tiebreak or [])]
    return cols


def number_distinct(dspans: DataFrame, extra_tiebreak: list[str] | None = None) -> DataFrame:
    """Per comment: ``d_ord`` (rank of the distinct span), ``first_pos`` (emit_pos
    of its first copy), the length of the comment's longest span, how many distinct spans
    are ``in_comment``, and ``alone``: no other distinct span overlaps or touches this one."""
    w = Window.partitionBy(KEY).orderBy(*order_columns(extra_tiebreak, TEXT_ORD in dspans.columns))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    numbered = dspans.withColumns(
        {
            "d_ord": F.row_number().over(w).cast("long"),
            "first_pos": F.coalesce(F.sum("copies").over(before), F.lit(0)).cast("long") + 1,
            "longest": F.max(F.abs(F.col("theme_end_char") - F.col("theme_start_char"))).over(whole),
            "in_comment": F.count("*").over(whole),
        }
    )
    along = Window.partitionBy(KEY).orderBy("theme_start_char")
    reached = F.max("theme_end_char").over(along.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("theme_start_char")
    reaches = F.lead("theme_start_char").over(along) <= F.col("theme_end_char")
    return numbered.withColumn("alone", ~(F.coalesce(reached, F.lit(False)) | F.coalesce(reaches, F.lit(False))))


def with_theme_order(spans: DataFrame, theme_order: DataFrame) -> DataFrame:
    """Add ``theme_ord`` from the registry; unknown themes get NULL (sorted last)."""
    if "theme_ord" in spans.columns:
        return spans
    lk = bounded_broadcast(
        theme_order.select(F.col("theme").alias("_o_theme"), F.col("theme_ord").cast("int").alias("theme_ord"))
    )
    return spans.join(lk, F.col("theme") == F.col("_o_theme"), "left").drop("_o_theme")


def distinct_spans(
    spans: DataFrame,
    theme_order: DataFrame,
    extra_tiebreak: list[str] | None = None,
    collapsed: bool = False,
) -> DataFrame:
    """Collapse copies and number distinct spans in emission order.

    ``theme_order`` maps ``theme`` to ``theme_ord``; themes missing from it (or
    with a NULL order) come last, by name.  ``collapsed=True`` means the input
    already has one row per distinct span with a ``copies`` column.
    """
    base = with_theme_order(spans, theme_order)
    if not collapsed:
        base = collapse_copies(base)
    return number_distinct(base, extra_tiebreak)


def expand_copies(dspans: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per copy again, with ``copy_idx`` (1-based) and ``emit_pos``.

    Groups above ``chunk`` copies are first cut into chunk descriptors which
    are hash-partitioned, so one hot group is generated by many tasks.
    """
    one = F.lit(1).cast("long")
    small = dspans.where(F.col("copies") <= chunk).withColumn("copy_idx", F.explode(F.sequence(one, F.col("copies"))))
    spark = dspans.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = (
        dspans.where(F.col("copies") > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("copies") - 1) / chunk).cast("long"))))
        .repartition(parts, KEY, "d_ord", "_chunk")
    )
    big = chunks.withColumn(
        "_j", F.explode(F.sequence(one, F.least(F.lit(chunk).cast("long"), F.col("copies") - F.col("_chunk") * chunk)))
    )
    big = big.select(*[c for c in dspans.columns], (F.col("_chunk") * chunk + F.col("_j")).alias("copy_idx"))
    rows = small.unionByName(big)
    return rows.withColumn("emit_pos", F.col("first_pos") + F.col("copy_idx") - 1)


def span_emission_order(spans: DataFrame, theme_order: DataFrame) -> DataFrame:
    """Every span row with ``emit_pos``: 1, 2, ... per comment in emission order."""
    cols = [c for c in spans.columns]
    rows = expand_copies(distinct_spans(spans, theme_order))
    return rows.select(*cols, "emit_pos")


def group_spans_by_comment(spans: DataFrame, theme_order: DataFrame) -> DataFrame:
    """One row per comment with its spans nested in emission order.

    The array is built from ``(emit_pos, span)`` structs and sorted by
    position, so the order never depends on how rows arrived.
    """
    rows = span_emission_order(spans, theme_order)
    elem = F.struct(
        F.col("emit_pos"),
        F.col("theme"),
        F.col("span_ord"),
        F.col("theme_text"),
        F.col("theme_start_char"),
        F.col("theme_end_char"),
        F.col("score").cast("double").alias("score"),
    )
    nested = rows.groupBy(KEY).agg(F.array_sort(F.collect_list(elem)).alias("_s"))
    return nested.select(
        KEY,
        F.size("_s").cast("long").alias("n_spans"),
        F.transform("_s", lambda x: x.dropFields("emit_pos")).alias("spans"),
    )
