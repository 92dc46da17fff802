"""Text quality classifier: hashed word n-grams and logistic regression.

Training reads a bounded sample of labelled texts and follows the regularised
leader, one text at a time. Scoring is a sparse dot product per text, done for
many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.llm.words import LOWER, SPACE, Slice, distinct_sets, hash_ranges, text_slices
from themescope.session import ship_package

BUCKETS = 1 << 18

# Labelled texts used for training, at most; chosen by a hash of their ids.
TRAINING_TEXTS = 6000

# Updates in all, at least; a small sample is passed over more often.
UPDATES = 18_000

# Kinds of bytes: white space, ASCII punctuation and symbols, and word characters.
_KIND = np.full(256, 2, np.uint8)
_KIND[:128] = [2 if chr(b).isalnum() else 1 for b in range(128)]
_KIND[SPACE] = 0


def features(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's single and paired tokens, without repeats.

    A token is a run of word characters or of punctuation, lower-cased.
    """
    kind = _KIND[s.data]
    edge = np.ones(len(kind) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[s.offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    if len(starts):
        solid = kind[starts] > 0
        starts, ends = starts[solid], ends[solid]
    owner = np.searchsorted(s.offsets, starts, side="right") - 1
    single = hash_ranges(LOWER[s.data], starts, ends)
    same = owner[1:] == owner[:-1]
    pair = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:])[same]
    owners = np.concatenate([owner, owner[1:][same]])
    order = np.argsort(owners, kind="stable")
    buckets = (np.concatenate([single, pair])[order] >> np.uint64(40)) % np.uint64(BUCKETS)
    return distinct_sets(buckets, np.searchsorted(owners[order], np.arange(len(s) + 1)))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in text_slices(batch.column(0)):
            buckets, first = features(s)
            buckets = buckets.astype(np.uint32)
            packed = pa.array([buckets[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
            kept = [batch.column(k).slice(s.first, len(s)) for k in range(1, batch.num_columns)]
            yield pa.RecordBatch.from_arrays([packed, *kept], ["buckets", *batch.schema.names[1:]])


def follow_the_leader(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 8.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> np.ndarray:
    """Weights after several passes of FTRL-proximal updates; the last is the bias.

    Every text's features have equal values and length one together. The rarer
    label weighs more, by the root of what would make both equal in total.
    """
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    balance = np.sqrt(len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2))))
    for _ in range(-(-UPDATES // max(1, len(labels)))):
        for buckets, label in zip(rows, labels, strict=True):
            at = np.append(buckets, BUCKETS)
            x = np.full(len(at), 1 / np.sqrt(max(1, len(buckets))))
            x[-1] = 1.0
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * balance[label] * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(np.arange(BUCKETS + 1))


def train(texts: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> np.ndarray:
    """Weights learnt from at most ``TRAINING_TEXTS`` of the labelled texts."""
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(id_column, F.col(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_column), id_column, "label")
        .limit(TRAINING_TEXTS)
    )
    rows = (
        texts.select(id_column, F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), id_column)  # TRAINING_TEXTS rows at most
        .select("text", F.col(id_column).cast("long").alias("doc"), "label")
        .mapInArrow(_training_rows, "buckets binary, doc long, label int")
        .toPandas()
    )
    order = np.random.default_rng(5).permutation(len(rows))
    rows = rows.sort_values(["doc", "label"]).iloc[order]
    return follow_the_leader([np.frombuffer(b, np.uint32).astype(np.int64) for b in rows["buckets"]], rows["label"].to_numpy(np.int64))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            for s in text_slices(batch.column(0)):
                buckets, first = features(s)
                total = np.concatenate([[0], np.cumsum(weights[buckets.astype(np.int64)])])
                n = np.diff(first)
                score = 1 / (1 + np.exp(-(total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(n, 1)) - weights[-1]))
                kept = [batch.column(k).slice(s.first, len(s)) for k in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(score)], [*batch.schema.names[1:], "score"])

    return run


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    threshold: float = 0.3,
) -> DataFrame:
    """Probability that each document is of good quality (label 1).

    ``labels`` holds the ids and labels to learn from; null labels are skipped.
    One document in five, those whose id's CRC-32 leaves no remainder by 5, is
    held out and never learnt from. Only the text enters the score; a null or
    empty text gets the model's bias. Without any label every score is 0.5.

    Returns ``id_column, held_out, score, predicted`` (1 from ``threshold`` up).
    """
    spark = docs.sparkSession
    ship_package(spark)
    held_out = F.crc32(F.col(id_column).cast("string")) % 5 == 0
    model = spark.sparkContext.broadcast(train(docs, labels.where(~held_out), id_column, text_column, label_column))
    return (
        docs.select(F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("doc"))
        .mapInArrow(_score(model), "doc long, score double")
        .select(
            F.col("doc").alias(id_column),
            (F.crc32(F.col("doc").cast("string")) % 5 == 0).alias("held_out"),
            "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
        )
    )
