"""Token-id files for training: texts encoded, packed and written in id order.

A token file is a folder of Parquet files. Each row holds some whole documents in
order: their ids and sizes, and all their token ids as Simple-8b words. Shards
follow each other in document order, so the rows' words end to end are the corpus
as one stream, and any row decodes on its own.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from themescope.llm import simple8b
from themescope.llm.words import LOWER, SPACE, Slice, Words, gather_ranges, hash_ranges, text_slices
from themescope.session import ship_package

# Token ids per row, at least; a longer document still lies in one row.
ROW_IDS = 250_000

# Distinct words that a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

SCHEMA = "shard int, first long, docs array<long>, sizes array<int>, words binary, blocks binary, escapes binary"


# How the supported vocabularies split text, after lower-casing it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 4  # kinds of bytes; 0 is white space


class WordTokenizer:
    """Encodes texts part by part with the ``tokenizers`` library, each part once.

    Only for vocabularies that lower-case texts and split them by ``WORD_PATTERN``. No
    token reaches over white space, or from an ASCII letter, digit or mark to one of
    another kind, so texts are cut there. Apostrophes and the characters of special
    strings are no such marks.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        if "Lowercase" not in json.dumps(spec["normalizer"]) or json.dumps(WORD_PATTERN) not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("the vocabulary does not lower-case texts or splits them by another pattern")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t["content"].encode() for t in spec["added_tokens"]]
        self.kinds = np.full(256, _OTHER, np.uint8)
        for b in range(33, 127):
            self.kinds[b] = _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK
        self.kinds[[b for b in b"'" + b"".join(self.specials) if self.kinds[b] == _MARK]] = _OTHER
        self.kinds[SPACE] = 0
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        # A run of letters is one word to the library, and its last token tells its end.
        letters = [w for w in words if w.isalpha()]
        for k in range(0, len(letters), 10_000):
            part = letters[k : k + 10_000]
            ids = np.array(self.library.encode(b" ".join(part).decode(), add_special_tokens=False).ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            raw = ids.tobytes()
            self.known.update((w, raw[a:b]) for w, a, b in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True))
        others = [w for w in words if not w.isalpha()]
        for k in range(0, len(others), 10_000):
            part = others[k : k + 10_000]
            encoded = self.library.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(part, encoded, strict=True))

    def _lowered(self, s: Slice) -> Slice:
        """The slice with A-Z lower-cased, but not where that could change its tokens."""
        data = LOWER[s.data]
        raw = data.tobytes()
        if any(special.lower() in raw for special in self.specials):  # special strings are found before lower-casing
            return s
        before_accent = np.flatnonzero(s.data[1:] >= 0x80)  # an accent may join a small letter only
        data[before_accent] = s.data[before_accent]
        return Slice(s.first, data, s.offsets)

    def _parts(self, s: Slice) -> Words:
        kind = self.kinds[s.data]
        edge = np.ones(len(kind) + 1, bool)
        left, right = kind[:-1], kind[1:]
        differ = left != right
        plain = (left < _OTHER) & (right < _OTHER)
        edge[1:-1] = (differ & (plain | (left == 0) | (right == 0))) | ((left == _DIGIT) & ~differ)
        edge[s.offsets] = True
        at = np.flatnonzero(edge)
        starts, ends = at[:-1], at[1:]
        solid = kind[starts] > 0 if len(starts) else np.zeros(0, bool)
        starts, ends = starts[solid], ends[solid]
        return Words(starts, ends, np.searchsorted(starts, s.offsets))

    def encode(self, s: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice's texts end to end, and how many each text has."""
        s = self._lowered(s)
        words = self._parts(s)
        _, first, which = np.unique(hash_ranges(s.data, words.starts, words.ends), return_index=True, return_inverse=True)
        raw = s.data.tobytes()
        distinct = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self._learn([w for w in distinct if w not in self.known])
        encoded = [self.known[w] for w in distinct]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(sizes) - sizes
        ids = np.frombuffer(b"".join(encoded), np.uint32)[gather_ranges(starts[which], sizes[which])]
        total = np.concatenate([[0], np.cumsum(sizes[which])])[words.first_word]
        return ids, np.diff(total)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _worker_tokenizer(definition) -> WordTokenizer:
    text = definition.value
    if text not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[text] = WordTokenizer(text)
    return _TOKENIZERS[text]


def _row(shard: int, first: int, docs: list[int], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    packed = simple8b.pack(np.concatenate(ids))
    columns = [
        pa.array([shard], pa.int32()),
        pa.array([first], pa.int64()),
        pa.array([docs], pa.list_(pa.int64())),
        pa.array([np.concatenate(sizes)], pa.list_(pa.int32())),
        *(pa.array([x.tobytes()], pa.binary()) for x in (packed.words, packed.blocks, packed.escapes)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["shard", "first", "docs", "sizes", "words", "blocks", "escapes"])


def _encode(definition, end_id: int, row_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = _worker_tokenizer(definition), TaskContext.get().partitionId()
        docs: list[int] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        first = waiting = 0
        for batch in batches:
            for s in text_slices(batch.column(1)):
                docs += batch.column(0).slice(s.first, len(s)).to_pylist()
                encoded, size = tokenizer.encode(s)
                ids.append(np.insert(encoded, np.cumsum(size), np.uint32(end_id)))
                sizes.append(size + 1)
                waiting += len(ids[-1])
                if waiting >= row_ids:
                    yield _row(shard, first, docs, sizes, ids)
                    first, waiting, docs, sizes, ids = first + waiting, 0, [], [], []
        if docs:
            yield _row(shard, first, docs, sizes, ids)

    return run


def write_token_file(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Writes every text's token ids, ``end_id`` after each, in ascending id order.

    A null text counts as empty. ``path`` must not exist yet. The vocabulary must
    be one that ``WordTokenizer`` supports; special strings inside texts become
    their ids and none are added.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    (
        rows.repartitionByRange("doc")
        .sortWithinPartitions("doc")
        .mapInArrow(_encode(definition, end_id, ROW_IDS), SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            packed = simple8b.Packed(
                int(sizes.sum()),
                np.frombuffer(row["words"], np.uint64),
                np.frombuffer(row["blocks"], np.int32),
                np.frombuffer(row["escapes"], np.uint64),
            )
            ends = np.cumsum(sizes)
            ids = np.split(simple8b.unpack(packed).astype("<u4"), ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["shard"]] * len(ids), pa.int32()),
                    pa.array(row["docs"], pa.int64()),
                    pa.array(row["first"] + ends - sizes),
                    pa.array(sizes),
                    pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                ],
                ["shard", "doc", "first", "n_tokens", "ids_crc32"],
            )


def token_file_index(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``id_column, start, n_tokens, ids_crc32`` of every document of a token file.

    Decodes all ids. ``start`` is the number of ids before the document in the whole
    file, ``ids_crc32`` the CRC-32 of its ids as little-endian 32-bit integers.
    """
    ship_package(spark)
    rows = spark.read.schema(SCHEMA).parquet(path)
    sizes = rows.select("shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    totals = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row for each shard
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    schema = "shard int, doc long, first long, n_tokens long, ids_crc32 long"
    return (
        rows.mapInArrow(_decode, schema)
        .join(shards, "shard")
        .select(F.col("doc").alias(id_column), (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
    )
