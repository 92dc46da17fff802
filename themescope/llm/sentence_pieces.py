"""Encoding and decoding with SentencePiece vocabularies of the merge type.

A text is split where no piece of the vocabulary can reach across, which leaves
words that repeat. Each distinct word is encoded once per worker process: an agenda
holds its adjacent symbol pairs in order of their pieces' scores, and the best pair
merges until none is left. The new words of every Arrow batch are checked against
the sentencepiece library before their ids are used.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themescope.llm.bpe import text_groups
from themescope.llm.words import gather_ranges
from themescope.session import ship_package

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_TEXT = " ⁇ "  # what an unknown id decodes to

# Distinct words that a worker process remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


@dataclass
class Pieces:
    """A vocabulary: ids and merge ranks of pieces, ids of single bytes, text of every id."""

    model: bytes
    ids: dict[str, int]
    ranks: dict[str, int]  # pieces that a merge can make, best score first; equal scores share a rank
    byte_ids: list[int]
    words: str  # pattern that finds the words
    first_byte: np.ndarray
    token_bytes: np.ndarray
    silent: np.ndarray  # ids that decode to nothing
    spaced: np.ndarray  # ids whose piece begins with a space


def _word_pattern(pieces: list[str]) -> str:
    """Finds the parts of a text between which no piece reaches.

    Characters that only stand alone in pieces are words of their own. Of the others, a
    word has spaces, then marks, then letters, if no piece has them in another order.
    """
    longer = [p for p in pieces if len(p) > 1]
    joining = sorted(set("".join(longer)) - {SPACE})
    letters = re.escape("".join(c for c in joining if c.isalpha()))
    marks = re.escape("".join(c for c in joining if not c.isalpha()))
    if not letters or not marks:
        return "(?s:.+)"
    ordered = re.compile(f"{SPACE}*[{marks}]*[{letters}]*")
    if not all(ordered.fullmatch(p) for p in longer):
        return "(?s:.+)"
    return f"(?s:{SPACE}*[{marks}]*[{letters}]+|{SPACE}*[{marks}]+|{SPACE}+|.)"


def read_pieces(path: str) -> Pieces:
    """The vocabulary of a ``.model`` file with byte fallback and no text normalisation."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_proto=model)
    every = range(library.get_piece_size())
    texts = [library.id_to_piece(i) for i in every]
    plain = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    byte_ids = [i for i in every if library.is_byte(i)]
    probe = "  ﬁ  é　"  # changed by the usual normalisation rules
    if len(byte_ids) != 256 or any(library.is_unused(i) for i in every) or library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{path} is not a byte-fallback vocabulary without normalisation")
    scores = {texts[i]: library.get_score(i) for i in plain if len(texts[i]) > 1}
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    raw = [t.replace(SPACE, " ").encode() for t in texts]
    for b, i in enumerate(byte_ids):
        raw[i] = bytes([b])
    for i in every:
        if library.is_control(i):
            raw[i] = b""
        elif library.is_unknown(i):
            raw[i] = UNKNOWN_TEXT.encode()
    return Pieces(
        model=model,
        ids={texts[i]: i for i in plain},
        ranks={p: order[s] for p, s in scores.items()},
        byte_ids=byte_ids,
        words=_word_pattern([texts[i] for i in plain]),
        first_byte=np.concatenate([[0], np.cumsum([len(r) for r in raw])]),
        token_bytes=np.frombuffer(b"".join(raw), np.uint8),
        silent=np.array([not r for r in raw]),
        spaced=np.array([texts[i].startswith(SPACE) for i in every]),
    )


def merge_word(pieces: Pieces, word: str) -> list[int]:
    """Token ids of one word: its best-scored adjacent pair merges, the leftmost of equals."""
    rank, symbols = pieces.ranks.get, list(word)
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    agenda = [(r, i, a + b) for i, (a, b) in enumerate(pairwise(symbols)) if (r := rank(a + b)) is not None]
    heapify(agenda)
    while agenda:
        _, i, pair = heappop(agenda)
        j = after[i]
        if j == end or not symbols[i] or symbols[i] + symbols[j] != pair:
            continue  # one of the two has merged with another symbol
        symbols[i], symbols[j] = pair, ""
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            right = pair + symbols[k]
            if (r := rank(right)) is not None:
                heappush(agenda, (r, i, right))
        h = before[i]
        if h >= 0:
            left = symbols[h] + pair
            if (r := rank(left)) is not None:
                heappush(agenda, (r, h, left))
    out: list[int] = []
    for symbol in filter(None, symbols):
        if symbol in pieces.ids:
            out.append(pieces.ids[symbol])
        else:
            out += [pieces.byte_ids[b] for b in symbol.encode()]
    return out


class _Words(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts with one vocabulary, remembering the words met so far."""

    def __init__(self, pieces: Pieces):
        from sentencepiece import SentencePieceProcessor

        self.pieces = pieces
        self.library = SentencePieceProcessor(model_proto=pieces.model)
        self.split = re.compile(pieces.words).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Words()
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids = [merge_word(self.pieces, w) for w in words]
        # The library puts a space before every text, so it can check words that begin with one.
        spaced = [k for k, w in enumerate(words) if w[0] == SPACE and w != SPACE]
        expected = self.library.encode([words[k][1:].replace(SPACE, " ") for k in spaced], num_threads=1)
        for k, want in zip(spaced, expected, strict=True):
            if want != ids[k]:
                raise ValueError(f"ids of {words[k]!r} differ from the sentencepiece library's: {ids[k]}, {want}")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum()))])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's ids start (end appended)."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        known, number = len(self.numbers), self.numbers.__getitem__
        found = [list(map(number, self.split(SPACE + t.replace(" ", SPACE)))) if t else [] for t in texts]
        if len(self.numbers) > known:
            self._learn(list(self.numbers)[known:])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        numbers = np.fromiter((n for x in found for n in x), np.int64, int(counts.sum()))
        sizes = self.first[numbers + 1] - self.first[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[gather_ranges(self.first[numbers], sizes)], ends[np.concatenate([[0], np.cumsum(counts)])]


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


def decode(pieces: Pieces, ids: np.ndarray) -> str:
    """The text of token ids. Every byte that is not UTF-8 becomes a replacement character."""
    silent = np.flatnonzero(pieces.silent[ids])
    if len(silent):  # characters don't continue past an id without text
        parts = [p for p in np.split(ids, silent) if len(p)]
        parts = [p[1:] if pieces.silent[p[0]] else p for p in parts]
    else:
        parts = [ids]
    texts, first = [], pieces.first_byte
    for part in filter(len, parts):
        raw = pieces.token_bytes[gather_ranges(first[part], first[part + 1] - first[part])].tobytes()
        if not texts and pieces.spaced[part[0]]:
            raw = raw[1:]  # the space put before every text
        texts.append(raw.decode("utf-8", "replace-each-byte"))
    return "".join(texts)


_ENCODERS: dict[int, Encoder] = {}


def _worker_encoder(shared) -> Encoder:
    pieces = shared.value
    if id(pieces) not in _ENCODERS:  # the encoder holds on to its vocabulary, so no other can get its address
        _ENCODERS.clear()
        _ENCODERS[id(pieces)] = Encoder(pieces)
    return _ENCODERS[id(pieces)]


def _share(spark: SparkSession, path: str):
    """The vocabulary as a broadcast of a few megabytes."""
    ship_package(spark)
    return spark.sparkContext.broadcast(read_pieces(path))


def _encode_texts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared)
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                ids, starts = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), lists], ["doc", "ids"])

    return run


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, ids``: every whole text as token ids, without begin or end ids.

    A null or empty text has none. Names of control pieces inside a text are plain
    text. Repeated rows and null ids are kept as they are; other columns are left out.
    """
    shared = _share(docs.sparkSession, model_path)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encode_texts(shared), "doc long, ids array<int>").withColumnRenamed("doc", id_column)


def _decode_ids(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            rows = batch.column(1)
            for k in range(0, len(rows), 256):
                texts = [decode(pieces, x.values.to_numpy()) if x.is_valid else None for x in rows[k : k + 256]]
                kept = [batch.column(c).slice(k, len(texts)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], ["doc", "ids", "text"])

    return run


def decode_pieces(encoded: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``id_column, ids, text``: token ids with the text they stand for; null ids have none."""
    shared = _share(encoded.sparkSession, model_path)
    rows = encoded.select(F.col(id_column).cast("long").alias("doc"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(_decode_ids(shared), "doc long, ids array<int>, text string").withColumnRenamed("doc", id_column)
