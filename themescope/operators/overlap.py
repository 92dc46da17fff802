"""Near-duplicate spans: candidate pairs, shared words, term cosine, suppression.

Two spans of one comment are near-duplicates when their character ranges
overlap or touch, their normalised texts share a word, and the cosine of
their term counts is strictly above 0.7.  The weaker span of such a pair is
flagged (``relevant = 0``); the stronger one has the longer text, or on equal
length the earlier emission position.  Flagged spans still flag others, so the
result is an existence test and can be written as joins instead of loops.

Pairs are found by a join on ``(comment, level, cell)``.  A span's length gives
its level, whose cells are at least as wide as the span, so it touches two at most.
Two spans meet at the level of the longer one, in the cell of the later start.  The
spans of a comment with very many thus split into small join groups, and a span with
wrong offsets changes nothing for the others.  In all other comments, cells are as wide
as the longest span, so that there is one level and hardly a span is shuffled twice.  Copies of a span are handled analytically (see
``ordering``), so they never produce pairs here.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themescope.functions import text as tx
from themescope.operators.ordering import distinct_spans, expand_copies
from themescope.schema import KEY, KEYLESS_PREFIX
from themescope.session import cut_lineage

# Width in code points of the cells of level 0; each level doubles it.
CELL_WIDTH = 128

# Comments with at most this many distinct spans have one level of cells; at worst, each
# two of these spans are compared.
ONE_LEVEL_SPANS = 1000

PAIR_ATTRS = ["d_ord", "first_pos", "copies", "theme", "theme_text", "theme_start_char", "theme_end_char", "tlen", "words", "toks", "tnorm"]

# Arrays that are packed into strings while spans are shuffled to their pairs.
PACKED = ["words", "toks"]


def with_text_features(dspans: DataFrame) -> DataFrame:
    """Comparison forms of the span text: words, terms, norm, length."""
    text = F.coalesce(F.col("theme_text"), F.lit(""))
    normal = dspans.withColumns({"tlen": F.length(text).cast("long"), "_norm": tx.norm_text(text)})
    first = normal.withColumns({"words": tx.words(F.col("_norm")), "toks": tx.tokens(F.col("_norm"))}).drop("_norm")
    return first.withColumn("tnorm", tx.shared_terms(F.col("toks"), F.col("toks")))


def comment_cell_width() -> Column:
    """The width of a comment's narrowest cells."""
    wide = F.greatest(F.col("longest") + 1, F.lit(CELL_WIDTH))
    return F.when(F.col("in_comment") <= ONE_LEVEL_SPANS, wide).otherwise(CELL_WIDTH)


def _in_cells(dspans: DataFrame, cell_width: int | Column) -> DataFrame:
    """Every span in the cells it touches, at its own level (``_own``) and at the
    levels of longer spans of its comment; ``_width`` is the cell's width."""
    low, high = F.least("theme_start_char", "theme_end_char"), F.greatest("theme_start_char", "theme_end_char")

    def level(length: F.Column) -> F.Column:
        return F.greatest(F.ceil(F.log2((length + 1) / F.lit(cell_width))), F.lit(0)).cast("int")

    own = level(high - low)
    levels = dspans.withColumn("_own_level", own).withColumn("_level", F.explode(F.sequence(own, F.greatest(own, level(F.col("longest"))))))
    levels = levels.withColumn("_width", (F.lit(cell_width) * F.pow(F.lit(2), F.col("_level"))).cast("long"))
    cells = F.sequence(F.floor(low / F.col("_width")).cast("long"), F.floor(high / F.col("_width")).cast("long"))
    return levels.withColumn("_cell", F.explode(cells)).withColumn("_own", F.col("_level") == F.col("_own_level"))


def distinct_candidate_pairs(dspans: DataFrame, cell_width: int | None = None) -> DataFrame:
    """Pairs of distinct spans (a before b) whose closed ranges intersect.

    Input: output of ``distinct_spans`` plus ``with_text_features``.  Output
    suffixed ``_a`` / ``_b``.  ``cell_width`` is the same for all comments if given.
 ``comment_unique_key`` plus every ``PAIR_ATTRS`` column
    suffixed ``_a`` / ``_b``.
    """
    place = [KEY, "_width", "_cell"]
    # Nulls go first, so that Spark plans both sides alike and shuffles them once.
    known = [F.col(c).isNotNull() for c in (KEY, "d_ord", "theme_start_char", "theme_end_char", "words")]
    met = dspans.where(reduce(and_, known, ~F.col("alone")))
    cells = _in_cells(met.withColumns({c: tx.packed(F.col(c)) for c in PACKED}), cell_width or comment_cell_width())

    def side(rows: DataFrame, name: str) -> DataFrame:
        # Plain columns, so that those which nobody reads are not shuffled.
        return rows.select(*place, *[F.col(c).alias(c + name) for c in PAIR_ATTRS])

    later_start = F.greatest("theme_start_char_x", "theme_start_char_y")
    meet = (
        (F.col("theme_end_char_x") >= F.col("theme_start_char_y"))
        & (F.col("theme_end_char_y") >= F.col("theme_start_char_x"))
        & (F.col("_cell") == F.floor(later_start / F.col("_width")))
    )
    # Spans of one level are shuffled once for both sides; shorter ones then join the longer.
    own = cells.where("_own")
    equal = side(own, "_x").join(side(own, "_y"), place).where(meet & (F.col("d_ord_x") < F.col("d_ord_y")))
    longer = side(own, "_x").join(side(cells.where(~F.col("_own")), "_y"), place).where(meet)
    first = F.col("d_ord_x") < F.col("d_ord_y")

    def ordered(x: str, y: str) -> list[F.Column]:
        return [F.when(first, F.col(c + x)).otherwise(F.col(c + y)) for c in PAIR_ATTRS]

    a = [F.col(c + "_x").alias(c + "_a") for c in PAIR_ATTRS]
    b = [F.col(c + "_y").alias(c + "_b") for c in PAIR_ATTRS]
    names = [c + end for end in ("_a", "_b") for c in PAIR_ATTRS]
    pairs = equal.select(KEY, *a, *b).union(longer.select(KEY, *[c.alias(n) for c, n in zip(ordered("_x", "_y") + ordered("_y", "_x"), names, strict=True)]))
    return pairs.withColumns({c + end: tx.unpacked(F.col(c + end)) for c in PACKED for end in ("_a", "_b")})


def distinct_near_duplicates(dspans: DataFrame, **kw) -> DataFrame:
    """Near-duplicate pairs of distinct spans, with loser and winner positions."""
    pairs = distinct_candidate_pairs(dspans, **kw).where(near_duplicate_expr())
    a_loses = F.col("tlen_a") < F.col("tlen_b")
    return pairs.withColumns(
        {
            "same_theme": F.col("theme_a") == F.col("theme_b"),
            "loser_ord": F.when(a_loses, F.col("d_ord_a")).otherwise(F.col("d_ord_b")),
            "winner_ord": F.when(a_loses, F.col("d_ord_b")).otherwise(F.col("d_ord_a")),
        }
    )


def near_duplicate_expr() -> F.Column:
    def near(pair: F.Column) -> F.Column:
        dot = tx.shared_terms(pair["toks_a"], pair["toks_b"])
        return F.arrays_overlap(pair["words_a"], pair["words_b"]) & tx.cosine_above(dot, pair["tnorm_a"], pair["tnorm_b"])

    # Inside a struct the arrays are unpacked once for each pair, not once for each term.
    return F.exists(F.array(F.struct(*[c + end for c in (*PACKED, "tnorm") for end in ("_a", "_b")])), near)


def self_duplicate(dspans_col_prefix: str = "") -> F.Column:
    """Whether the copies of a distinct span are near-duplicates of each other:
    they belong to one comment, their ranges touch themselves (end >= start) and the
    text has a term."""
    p = dspans_col_prefix
    one_comment = ~F.coalesce(F.startswith(F.col(KEY), F.lit(KEYLESS_PREFIX)), F.lit(False))
    return one_comment & (F.col(p + "theme_end_char") >= F.col(p + "theme_start_char")) & (F.col(p + "tnorm") > 0)


def suppression_flags(dspans: DataFrame, near: DataFrame) -> DataFrame:
    """Per distinct span: ``lost_same`` / ``lost_cross`` (beaten by another
    distinct span of the same / a different theme) and ``self_dup``."""
    losers = near.groupBy(F.col(KEY).alias("_lk"), F.col("loser_ord").alias("_lo")).agg(
        F.max(F.col("same_theme").cast("int")).alias("_same"),
        F.max((~F.col("same_theme")).cast("int")).alias("_cross"),
    )
    flagged = dspans.join(
        losers, (F.col(KEY) == F.col("_lk")) & (F.col("d_ord") == F.col("_lo")), "left"
    ).drop("_lk")
    return flagged.withColumns(
        {
            "lost_same": F.coalesce(F.col("_same") == 1, F.lit(False)),
            "lost_cross": F.coalesce(F.col("_cross") == 1, F.lit(False)),
            "self_dup": self_duplicate(),
        }
    ).drop("_lo", "_same", "_cross")


def row_flags(rows: DataFrame) -> DataFrame:
    """After ``expand_copies``: ``same_flag`` and ``cross_flag`` per row.

    Of a group of exact copies, every copy after the first is beaten by the
    first (equal text, earlier position) whenever copies are near-duplicates.
    """
    same = F.col("lost_same") | ((F.col("copy_idx") > 1) & F.col("self_dup"))
    return rows.withColumn("same_flag", same).withColumn("cross_flag", F.col("lost_cross"))


def prepared(spans: DataFrame, theme_order: DataFrame, materialize: bool = True) -> DataFrame:
    """Distinct spans in emission order with text features, written once to the
    shared checkpoint folder when ``materialize`` (they feed several branches)."""
    d = with_text_features(distinct_spans(spans, theme_order))
    return cut_lineage(d, "distinct-spans") if materialize else d


def suppressed_rows(spans: DataFrame, theme_order: DataFrame, materialize: bool = True, **kw) -> DataFrame:
    """All span rows with ``emit_pos``, ``same_flag`` and ``cross_flag``."""
    d = prepared(spans, theme_order, materialize)
    near = distinct_near_duplicates(d, **kw)
    flags = suppression_flags(d, near)
    return row_flags(expand_copies(flags))


# ---------------------------------------------------------------------------
# Row-level pair tables (copies included), for reporting and inspection.


def expand_pairs(dpairs: DataFrame, d: DataFrame) -> DataFrame:
    """Row-level pairs from distinct pairs plus the pairs among copies.

    Distinct pair (a, b) with ``m_a`` and ``m_b`` copies gives ``m_a * m_b``
    row pairs; a distinct span whose range touches itself gives one pair per
    two of its copies.  The positions are the rows' ``emit_pos``.
    """
    one = F.lit(1).cast("long")
    std = [KEY] + [c + "_a" for c in PAIR_ATTRS] + [c + "_b" for c in PAIR_ATTRS]
    cross = (
        dpairs.select(*std).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies_a") - 1)))
        .withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies_b") - 1)))
        .withColumn("pos_a", F.col("first_pos_a") + F.col("_i"))
        .withColumn("pos_b", F.col("first_pos_b") + F.col("_j"))
        .drop("_i", "_j")
    )
    selfp = d.where((F.col("copies") > 1) & (F.col("theme_end_char") >= F.col("theme_start_char")))
    sel = selfp.select(KEY, *[F.col(c).alias(c + "_a") for c in PAIR_ATTRS], *[F.col(c).alias(c + "_b") for c in PAIR_ATTRS])
    sel = (
        sel.withColumn("_i", F.explode(F.sequence(one, F.col("copies_a") - 1)))
        .withColumn("_j", F.explode(F.sequence(F.col("_i") + 1, F.col("copies_a"))))
        .withColumn("pos_a", F.col("first_pos_a") + F.col("_i") - 1)
        .withColumn("pos_b", F.col("first_pos_a") + F.col("_j") - 1)
        .drop("_i", "_j")
    )
    return cross.unionByName(sel)


def candidate_pair_rows(spans: DataFrame, theme_order: DataFrame, materialize: bool = True, **kw) -> DataFrame:
    """Every pair of span rows of a comment whose ranges overlap or touch."""
    d = prepared(spans, theme_order, materialize)
    dp = distinct_candidate_pairs(d, **kw)
    return expand_pairs(dp, d)


def span_candidate_pairs(spans: DataFrame, theme_order: DataFrame, **kw) -> DataFrame:
    p = candidate_pair_rows(spans, theme_order, **kw)
    return p.select(
        KEY,
        "pos_a",
        "pos_b",
        F.col("theme_a"),
        F.col("theme_b"),
        F.col("theme_text_a").alias("text_a"),
        F.col("theme_text_b").alias("text_b"),
        F.col("theme_start_char_a").alias("start_a"),
        F.col("theme_end_char_a").alias("end_a"),
        F.col("theme_start_char_b").alias("start_b"),
        F.col("theme_end_char_b").alias("end_b"),
    )


def shared_words(spans: DataFrame, theme_order: DataFrame, **kw) -> DataFrame:
    p = candidate_pair_rows(spans, theme_order, **kw)
    common = F.array_sort(F.array_intersect(F.col("words_a"), F.col("words_b")))
    return p.select(KEY, "pos_a", "pos_b", common.alias("common")).withColumn(
        "n_common", F.size("common").cast("long")
    )


def pair_cosine(spans: DataFrame, theme_order: DataFrame, **kw) -> DataFrame:
    p = candidate_pair_rows(spans, theme_order, **kw)
    dot = tx.shared_terms(F.col("toks_a"), F.col("toks_b"))
    return (
        p.select(KEY, "pos_a", "pos_b", dot.alias("dot"), F.col("tnorm_a").alias("norm_a"), F.col("tnorm_b").alias("norm_b"))
        .withColumn("cosine", tx.cosine(F.col("dot"), F.col("norm_a"), F.col("norm_b")))
    )


def span_overlap_pairs(spans: DataFrame, theme_order: DataFrame, materialize: bool = True, **kw) -> DataFrame:
    d = prepared(spans, theme_order, materialize)
    dp = distinct_candidate_pairs(d, **kw).where(near_duplicate_expr())
    near_self = d.where(self_duplicate())
    p = expand_pairs(dp, near_self)
    return p.select(
        KEY,
        "pos_a",
        "pos_b",
        "theme_a",
        "theme_b",
        F.col("theme_text_a").alias("text_a"),
        F.col("theme_text_b").alias("text_b"),
        (F.col("theme_a") == F.col("theme_b")).alias("same_theme"),
    )


def suppress_same_theme(spans: DataFrame, theme_order: DataFrame, **kw) -> DataFrame:
    rows = suppressed_rows(spans, theme_order, **kw)
    return rows.select(
        KEY,
        "emit_pos",
        "theme",
        "span_ord",
        "theme_text",
        "theme_start_char",
        "theme_end_char",
        F.when(F.col("same_flag"), 0).otherwise(1).cast("long").alias("relevant"),
    )


def suppress_cross_theme(spans: DataFrame, theme_order: DataFrame, **kw) -> DataFrame:
    rows = suppressed_rows(spans, theme_order, **kw)
    return rows.select(
        KEY,
        "emit_pos",
        "theme",
        "span_ord",
        "theme_text",
        F.when(F.col("cross_flag"), 0).otherwise(1).cast("long").alias("relevant_cross"),
        F.when(F.col("cross_flag") | F.col("same_flag"), 0).otherwise(1).cast("long").alias("relevant"),
    )
