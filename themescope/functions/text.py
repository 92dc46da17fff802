"""Text normalisation and term-count similarity as Spark column expressions.

Everything here stays inside the JVM: trimming, case mapping and splitting use
built-in functions, and term counts use higher-order array functions, so no
row leaves Spark for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from themescope.schema import ASCII_PUNCTUATION, WHITESPACE, WHITESPACE_CLASS, regex_class

# A term is a maximal run of two or more Unicode letters, numbers or
# underscores (the default term pattern of a bag-of-words vectoriser).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

PUNCTUATION_CLASS = regex_class(ASCII_PUNCTUATION)


def strip_ws(text: Column) -> Column:
    """Remove white space (Python's definition) from both ends."""
    return F.trim(text, F.lit(WHITESPACE))


def phrase_key(text: Column) -> Column:
    """Strip white space at both ends, then apply full Unicode lower-casing."""
    return F.lower(strip_ws(text))


def norm_text(text: Column) -> Column:
    """Delete ASCII punctuation (not replace it), then lower-case."""
    return F.lower(F.regexp_replace(text, PUNCTUATION_CLASS + "+", ""))


def words(norm: Column) -> Column:
    """Distinct white-space separated words of a normalised text, sorted."""
    pieces = F.split(F.regexp_replace(norm, WHITESPACE_CLASS + "+", " "), " ")
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda w: w != F.lit(""))))


def tokens(norm: Column) -> Column:
    """Terms of a normalised text, in order of appearance, with repeats."""
    return F.regexp_extract_all(norm, F.lit(TOKEN_PATTERN), 0)


def packed(pieces: Column) -> Column:
    """Words or terms as one string, which takes less room in a shuffle than an array."""
    return F.array_join(pieces, " ")


def unpacked(pieces: Column) -> Column:
    """The array that ``packed`` was given: no word or term is empty or has a space."""
    return F.array_remove(F.split(pieces, " "), "")


def term_counts(toks: Column) -> Column:
    """``array<struct<term, n>>``: each distinct term with its count."""
    return F.transform(
        F.array_distinct(toks),
        lambda t: F.struct(
            t.alias("term"), F.size(F.filter(toks, lambda x: x == t)).cast("long").alias("n")
        ),
    )


def squared_norm(counts: Column) -> Column:
    """Sum of squared term counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, c: acc + c["n"] * c["n"])


def dot_product(counts_a: Column, toks_b: Column) -> Column:
    """Integer dot product of two term-count vectors."""
    return F.aggregate(
        counts_a,
        F.lit(0).cast("long"),
        lambda acc, c: acc + c["n"] * F.size(F.filter(toks_b, lambda x: x == c["term"])),
    )


def shared_terms(toks_a: Column, toks_b: Column) -> Column:
    """The same dot product from the terms alone, without their counts."""
    return F.aggregate(toks_a, F.lit(0).cast("long"), lambda acc, t: acc + F.size(F.filter(toks_b, lambda x: x == t)))


def cosine(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """Cosine from integer parts; 0.0 when either side has no term."""
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(0.0)).otherwise(
        dot.cast("double") / F.sqrt(norm_a.cast("double") * norm_b.cast("double"))
    )


def cosine_above(dot: Column, norm_a: Column, norm_b: Column, threshold_pct: int = 70) -> Column:
    """Exact test ``cosine > threshold`` on integers: ``100² · d² > t² · a · b``.

    Using integers avoids the rounding that makes a cosine of exactly 0.7
    compare either way in floating point; exactly the threshold is not above.
    """

    def above(number: str) -> Column:
        d, a, b = (c.cast(number) for c in (dot, norm_a, norm_b))
        return F.lit(100 * 100).cast(number) * d * d > F.lit(threshold_pct * threshold_pct).cast(number) * a * b

    small = F.greatest(dot, norm_a, norm_b) < 10_000_000  # the products fit into 64 bits
    return (dot > 0) & F.when(small, above("long")).otherwise(above("decimal(38,0)"))
