"""Document quality rules: plain text counts and an n-gram perplexity band.

A modified Kneser-Ney model over runs of four characters is counted on the whole
corpus, with every run that occurs in it, so it grows with the corpus. Documents whose
perplexity lies outside their language's band, too predictable or too odd, are
rejected. The band is set by the language's own median and spread.

The model is a table of hashes and log probabilities. Workers hold it as sorted arrays,
a block of bounded size at a time; a larger model passes the texts through more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themescope.llm.words import SPACE, Slice, find_words, hash_ranges, run_hashes, text_slices
from themescope.operators.sizing import bounded_broadcast
from themescope.session import cut_lineage, ship_package

# Characters in an n-gram, and bits for each in its key.
ORDER = 4
BITS = 16

# N-grams of the model that a worker holds at once.
BLOCK_NGRAMS = 4_000_000

# N-grams that a task counts before it hands them on.
COUNTED_NGRAMS = 2_000_000

# White space is one character to the model, digits are another, and case doesn't matter.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
_FOLD[SPACE] = 32

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def text_ngrams(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The key of the n-gram that ends at each character, and where each text's start.

    Texts begin after spaces. A character beyond the basic plane shares its number with
    others of its kind.
    """
    data = np.append(_FOLD[s.data], np.zeros(3, np.uint32))
    at = np.flatnonzero((s.data & 0xC0) != 0x80)
    a, b, c, d = data[at], data[at + 1] & 63, data[at + 2] & 63, data[at + 3] & 63
    code = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c], 0xD800 | (c << 6 | d) & 0x7FF)
    first = np.searchsorted(at, s.offsets)
    position = np.arange(len(at)) - np.repeat(first[:-1], np.diff(first))
    code = code.astype(np.uint64)
    keys = code.copy()
    for k in range(1, ORDER):
        before = np.full(len(code), 32, np.uint64)
        before[k:] = code[:-k]
        before[position < k] = 32
        keys |= before << np.uint64(k * BITS)
    return keys.view(np.int64), first


def text_frequencies(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and in how many texts each occurs."""
    order = np.argsort(keys, kind="stable")  # so equal keys stay in the order of their texts
    keys, text = keys[order], np.repeat(np.arange(len(first) - 1), np.diff(first))[order]
    new_key = np.diff(keys, prepend=keys[:1] - 1) != 0
    new_text = new_key | (np.diff(text, prepend=-1) != 0)
    starts = np.flatnonzero(new_key)
    return keys[starts], np.add.reduceat(new_text, starts, dtype=np.int64) if len(starts) else starts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for s in text_slices(batch.column(0)):
            found, n = text_frequencies(*text_ngrams(s))
            keys, which = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, n]), len(keys)).astype(np.int64)
            if len(keys) > COUNTED_NGRAMS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["ngram", "n"])
                keys, counts = keys[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["ngram", "n"])


def kneser_ney(counted: DataFrame) -> DataFrame:
    """``ngram, p``: modified Kneser-Ney estimates from ``ngram, n``, the texts with each.

    A text counts an n-gram once, however often it repeats it. ``p`` is the probability of an n-gram's last character after the others. Shorter
    n-grams count the different characters that precede them. The discounts for counts
    of one, two and more follow from the counts of counts, and what they free is spread
    by the next shorter model. An n-gram of a single text is judged as if it had not
    been met, or it would make that very text look likely.
    """
    levels = [counted]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << (length * BITS)) - 1)).alias("ngram")
        levels.append(cut_lineage(levels[-1].select(shorter).groupBy("ngram").agg(F.count("*").alias("n")), "shorter-ngrams"))
    model = None
    for length, level in enumerate(reversed(levels), 1):
        row = level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
        n1, n2, n3, n4 = (max(1, n) for n in row)
        y = n1 / (n1 + 2 * n2)
        one, two, more = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.1, 0.2, 0.3], [0.9, 1.8, 2.7]).tolist()
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        level = level.withColumns({"context": F.shiftrightunsigned("ngram", BITS), "discount": discount})
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("freed"))
        if model is None:
            level = level.withColumns({"shorter": F.lit(2.0**-BITS), "unmet_shorter": F.lit(2.0**-BITS)})
        else:
            suffix = F.col("ngram").bitwiseAND(F.lit((1 << ((length - 1) * BITS)) - 1))
            model = model.select(F.col("ngram").alias("suffix"), F.col("known").alias("shorter"), F.col("p").alias("unmet_shorter"))
            level = level.withColumn("suffix", suffix).join(model, "suffix")
        known = (F.col("n") - F.col("discount") + F.col("freed") * F.col("shorter")) / F.col("total")
        others = F.when(F.col("total") > 1, (F.col("freed") - one) / (F.col("total") - 1)).otherwise(1.0)
        unmet = others * F.col("unmet_shorter")
        model = level.join(contexts, "context").select("ngram", known.alias("known"), F.when(F.col("n") == 1, unmet).otherwise(known).alias("p"))
    return model.select("ngram", "p")


def model_blocks(model: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The model's keys and log probabilities in blocks, each sorted by key."""
    blocks = -(-model.count() // BLOCK_NGRAMS)
    for block in range(blocks):
        rows = model.where(F.pmod(F.xxhash64("ngram"), F.lit(blocks)) == block).toPandas()  # about BLOCK_NGRAMS rows
        keys = rows["ngram"].to_numpy(np.int64)
        order = np.argsort(keys)
        yield keys[order], np.log(rows["p"].to_numpy(np.float64))[order].astype(np.float32)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each hash occurs within its owner, and whether it came earlier."""
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    group = np.cumsum(new) - 1
    times = np.bincount(group) if len(h) else np.zeros(0, np.int64)
    out = np.empty((2, len(h)), np.int64)
    out[0, order], out[1, order] = times[group], ~new
    return out


def text_counts(s: Slice) -> dict[str, np.ndarray]:
    """The rule counts of each text of a slice."""
    words = find_words(s)
    n_words = words.counts
    text = np.arange(len(s))
    solid = ~SPACE[s.data]
    stats = {
        "n_words": n_words,
        "word_chars": _per_text(solid & ((s.data & 0xC0) != 0x80), s.offsets),
        "n_symbols": _per_text(_SYMBOL[s.data], s.offsets),
    }

    cut = np.unique(np.concatenate([s.offsets, np.flatnonzero(s.data == 10) + 1]))
    starts, ends = cut[:-1], cut[1:]
    ends = ends - (s.data[ends - 1] == 10) if len(ends) else ends
    worded = _per_text(solid, np.concatenate([starts, [len(s.data)]])) > 0
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(s.offsets, starts, side="right") - 1
    earlier = _repeats(hash_ranges(s.data, starts, ends), owner)[1]
    stats["n_dup_lines"] = np.bincount(owner, earlier, minlength=len(s)).astype(np.int64)

    windows, first = run_hashes(hash_ranges(s.data, words.starts, words.ends), words.first_word, 3)
    owner = np.repeat(text, np.diff(first))
    again = (_repeats(windows, owner)[0] > 1) & (n_words[owner] >= 3)
    at = (np.arange(len(windows)) + (words.first_word[:-1] - first[:-1])[owner])[again]
    covered = np.zeros(len(words.starts), bool)
    for k in range(3):
        covered[at + k] = True
    stats["n_repeat_words"] = _per_text(covered, words.first_word)
    return stats


def _log_probabilities(s: Slice, block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the summed log probability of its n-grams in the block, and its size."""
    keys, logs = block
    wanted, first = text_ngrams(s)
    different, which = np.unique(wanted, return_inverse=True)
    at = np.minimum(np.searchsorted(keys, different), len(keys) - 1)
    found = np.where(keys[at] == different, logs[at], 0).astype(np.float64)
    return _per_text(found[which], first), np.diff(first)


def _add_block(shared):
    """Adds a block's log probabilities to those of the blocks before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch.column(1).to_numpy()
            parts = [_log_probabilities(s, shared.value)[0] for s in text_slices(batch.column(0))]
            total = pa.array(before + np.concatenate([*parts, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), total, *batch.columns[2:]], batch.schema.names)

    return run


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in text_slices(batch.column(0)):
                stats = text_counts(s)
                logs, size = _log_probabilities(s, shared.value)
                surprise = -(logs + batch.column(1).slice(s.first, len(s)).to_numpy()) / np.maximum(size, 1)
                columns = [*(pa.array(v.astype(np.int64)) for v in stats.values()), pa.array(surprise, mask=size == 0)]
                kept = [batch.column(k).slice(s.first, len(s)) for k in range(2, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*kept, *columns], [*batch.schema.names[2:], *stats, "log_perplexity"])

    return run


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    lower: float = 9.0,
    upper: float = 9.0,
    least_spread: float = 0.01,
) -> DataFrame:
    """The counts, perplexity and verdict of every document.

    Returns ``id_column, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, log_perplexity, base_failed, kept``. Words are separated by
    ASCII white space; a null text counts as empty, has no perplexity and fails
    the base rules. A document that passes these is kept when the log of its
    perplexity per character lies from ``lower`` spreads below its language's median to
    ``upper`` above; the spread is the median distance from the median, at least
    ``least_spread``. Both are taken over the language's different texts that pass
    the base rules. Documents without a language form a group of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("doc"), F.col(language_column).cast("string").alias("language")
    ).withColumn("content", F.xxhash64("text"))
    counted = texts.select("text").mapInArrow(_count_ngrams, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    model = cut_lineage(kneser_ney(cut_lineage(counted, "ngrams")), "ngram-model")
    blocks = [spark.sparkContext.broadcast(block) for block in model_blocks(model)]
    if not blocks:  # no characters at all
        blocks = [spark.sparkContext.broadcast((np.zeros(1, np.int64), np.zeros(1, np.float32)))]
    rows = texts.select("text", F.lit(0.0).alias("log_probability"), "doc", "language", "content")
    for block in blocks[:-1]:
        rows = rows.mapInArrow(_add_block(block), rows.schema)
    schema = (
        "doc long, language string, content long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, log_perplexity double"
    )
    scored = cut_lineage(rows.mapInArrow(_score(blocks[-1]), schema).withColumn("base_failed", base_failed()), "quality")

    # Copies count once: a text repeated often would else set the band by itself.
    passing = scored.where("not base_failed").groupBy("language", "content").agg(F.min("log_perplexity").alias("log_perplexity"))
    middle = passing.groupBy("language").agg(F.percentile_approx("log_perplexity", 0.5, 10000).alias("middle"))
    same = F.col("language").eqNullSafe(F.col("band_language"))
    middle = bounded_broadcast(middle.withColumnRenamed("language", "band_language"))
    spread = (
        passing.join(middle, same)
        .groupBy("band_language", "middle")
        .agg(F.percentile_approx(F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10000).alias("spread"))
        .withColumn("spread", F.greatest("spread", F.lit(least_spread)))
    )
    away = (F.col("log_perplexity") - F.col("middle")) / F.col("spread")
    return scored.join(bounded_broadcast(spread), same, "left").select(
        F.col("doc").alias(id_column),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_perplexity", "base_failed"),
        (~F.col("base_failed") & F.coalesce(away.between(-lower, upper), F.lit(False))).alias("kept"),
    )
