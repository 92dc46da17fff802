"""Byte-level byte-pair encoding and decoding in batched numpy merge rounds.

The merges of many words run together: all their symbols lie in one flat array,
each round looks up every adjacent pair by binary search over sorted pair keys,
and every word applies its lowest-ranked pair. Words repeat, so a worker process
encodes each distinct one once and keeps it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themescope.llm.words import gather_ranges
from themescope.session import ship_package

# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

# Distinct words that a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

# Characters of text handled at once; a single longer text is still handled whole.
TEXT_CHARS = 1_000_000

_NEVER = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """A byte-level vocabulary: token bytes, sorted pair keys with ranks, special strings."""

    first_byte: np.ndarray
    token_bytes: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    specials: dict[str, int] = field(default_factory=dict)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from its ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    letters, ids = _byte_letters(), spec["model"]["vocab"]
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *specials.values()]) + 1)
    for text, i in ids.items():
        tokens[i] = text.encode() if text in specials else bytes(letters[c] for c in text)
    for text, i in specials.items():
        tokens[i] = text.encode()
    keys, merged = [], []
    for pair in spec["model"]["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        keys.append((ids[left] << 32) | ids[right])
        merged.append(ids[left + right])
    order = np.argsort(np.array(keys, np.int64))
    by_byte = {b: ids[c] for c, b in letters.items()}
    return Vocabulary(
        first_byte=np.concatenate([[0], np.cumsum([len(t) for t in tokens])]),
        token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
        byte_ids=np.array([by_byte[b] for b in range(256)], np.int64),
        pair_keys=np.array(keys, np.int64)[order],
        pair_ranks=order,
        merged=np.array(merged, np.int64)[order],
        specials=specials,
    )


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and where each word's ids start (end appended)."""
    sizes = np.array([len(w) for w in words], np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    keys = vocabulary.pair_keys
    while len(symbols):
        pair = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        known = (keys[at] == pair) & (owner[:-1] == owner[1:])
        ranks = np.append(np.where(known, vocabulary.pair_ranks[at], _NEVER), _NEVER)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        length = np.diff(np.append(starts, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), length)
        finished = lowest == _NEVER
        done.append((owner[finished], symbols[finished]))
        chosen = (ranks == lowest) & ~finished
        # Of overlapping equal pairs, as in "aaa", every second one merges.
        touching = np.flatnonzero(chosen[1:] & chosen[:-1]) + 1
        if len(touching):
            run = np.flatnonzero(np.append(True, np.diff(touching) > 1))
            place = np.arange(len(touching)) - np.repeat(run, np.diff(np.append(run, len(touching))))
            chosen[touching[place % 2 == 0]] = False
        left = np.flatnonzero(chosen)
        symbols[left] = vocabulary.merged[at[left]]
        keep = ~finished
        keep[left + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
    owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(owner, kind="stable")
    return symbols[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


class _Numbers(dict):
    """Numbers words in order of appearance and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Encodes texts with one vocabulary, remembering the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(SPLIT).findall
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)
        for text, i in self.vocabulary.specials.items():
            self.numbers["\0special\0" + text] = len(self.numbers)
            self.ids = np.append(self.ids, np.int32(i))
            self.first = np.append(self.first, self.first[-1] + 1)

    def _split(self, text: str) -> list[int]:
        number = self.numbers.__getitem__
        if self.specials is None or not self.specials.search(text):
            return list(map(number, self.words(text)))
        out: list[int] = []
        for k, part in enumerate(self.specials.split(text)):
            out += [number("\0special\0" + part)] if k % 2 else map(number, self.words(part))
        return out

    def word_numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts' words end to end, and where each text's start.

        ``first`` then tells where each number's ids lie in ``ids``.
        """
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        numbers = [np.array(self._split(t), np.int64) for t in texts]
        if self.numbers.new:
            ids, first = merge_words(self.vocabulary, [w.encode() for w in self.numbers.new])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.first = np.concatenate([self.first, self.first[-1] + first[1:]])
            self.numbers.new = []
        starts = np.concatenate([[0], np.cumsum([len(x) for x in numbers])]).astype(np.int64)
        return np.concatenate([*numbers, np.zeros(0, np.int64)]), starts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        numbers, starts = self.word_numbers(texts)
        sizes = self.first[numbers + 1] - self.first[numbers]
        ids = self.ids[gather_ranges(self.first[numbers], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[starts]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        numbers, starts = self.word_numbers(texts)
        total = np.concatenate([[0], np.cumsum(self.first[numbers + 1] - self.first[numbers])])
        return np.diff(total[starts])


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of token ids; bytes that are not UTF-8 become replacement characters."""
    first = vocabulary.first_byte
    at = gather_ranges(first[ids], first[ids + 1] - first[ids])
    return vocabulary.token_bytes[at].tobytes().decode("utf-8", "replace")


_ENCODERS: dict[int, Encoder] = {}


def worker_encoder(shared) -> Encoder:
    """This worker process's encoder for a broadcast vocabulary."""
    key = id(shared.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value)
    return _ENCODERS[key]


def text_groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column in groups of about ``TEXT_CHARS``; null counts as empty."""
    group: list[str] = []
    first = size = 0
    for k, value in enumerate(column):
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= TEXT_CHARS:
            yield first, group
            first, group, size = k + 1, [], 0
    if group:
        yield first, group


def share_vocabulary(spark: SparkSession, path: str):
    """The vocabulary as a broadcast of a few megabytes."""
    ship_package(spark)
    return spark.sparkContext.broadcast(read_vocabulary(path))


def _encode_texts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(ids, pa.list_(pa.int32()))], ["doc", "ids"]
                )

    return run


def encode_texts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, ids``: every text as token ids, a null text as none.

    Special strings inside a text become their single ids.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encode_texts(shared), "doc long, ids array<int>").withColumnRenamed("doc", id_column)


def _decode_ids(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            rows = batch.column(1)
            for k in range(0, len(rows), 256):
                texts = [decode(vocabulary, x.values.to_numpy()) if x.is_valid else None for x in rows[k : k + 256]]
                kept = [batch.column(c).slice(k, len(texts)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], ["doc", "ids", "text"])

    return run


def decode_ids(encoded: DataFrame, vocabulary_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``id_column, ids, text``: token ids with the text they stand for."""
    shared = share_vocabulary(encoded.sparkSession, vocabulary_path)
    rows = encoded.select(F.col(id_column).cast("long").alias("doc"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(_decode_ids(shared), "doc long, ids array<int>, text string").withColumnRenamed("doc", id_column)


def id_digests(decoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column, n_tokens, ids_sha256, decoded_sha256`` to compare token ids between
    systems: digests of the decimal ids joined by commas, and of the decoded text."""
    return decoded.select(
        id_column,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
