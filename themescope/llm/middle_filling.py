"""Fill-in-the-middle documents: texts cut in three, with the middle moved to the end.

Where a document is cut is a number of units: runs of ASCII letters and single other
characters. Texts are divided at points that their own content sets, so a passage
that many documents share gives the same chunks in all of them. A worker counts a
chunk's units once and remembers them by the chunk's content. The counts of a text's
chunks add up to its length and tell which chunk a cut lies in; only that one is
searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themescope.llm.words import Slice, text_slices
from themescope.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# A chunk ends where the hash of the last WINDOW bytes has CHUNK_BITS zero bits.
WINDOW = 16
CHUNK_BITS = 9

# Bytes of chunks that a worker process remembers before it starts afresh.
REMEMBERED_BYTES = 64_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LEADING = np.ones(256, bool)  # bytes that begin a character
_LEADING[0x80:0xC0] = False
_CODES = np.random.default_rng(17).integers(0, 1 << 32, 256, dtype=np.uint32)


class Summary(NamedTuple):
    """What a chunk adds to a text."""

    units: int  # a letter run at the chunk's start counts as one
    characters: int
    begins_in_letters: bool
    ends_in_letters: bool


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Whether a unit begins at each byte."""
    letter = _LETTER[data]
    starts = _LEADING[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def chunk_starts(s: Slice) -> np.ndarray:
    """Where the chunks of a slice's texts begin, with the end appended."""
    rolling, width = _CODES[s.data], 1
    while width < WINDOW:  # the hash of 2w bytes is made of two of w bytes
        before = np.zeros_like(rolling)
        before[width:] = rolling[:-width]
        rolling = rolling + before * np.uint32(pow(0x9E3779B1, width, 1 << 32))
        width *= 2
    ends = np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    return np.unique(np.concatenate([ends, s.offsets]))


class ChunkMemory:
    """Summaries of the chunks met so far, found by the chunks' whole content."""

    def __init__(self):
        self.known: dict[bytes, Summary] = {}
        self.size = 0

    def summaries(self, chunks: list[bytes]) -> np.ndarray:
        """One row for each chunk, with the fields of ``Summary``."""
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        new = [c for c in dict.fromkeys(chunks) if c not in self.known]
        if new:
            data = np.frombuffer(b"".join(new), np.uint8)
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            first = np.cumsum(sizes) - sizes
            starts = unit_starts(data)
            starts[first] = _LEADING[data[first]]
            units = np.add.reduceat(starts, first, dtype=np.int64).tolist()
            characters = np.add.reduceat(_LEADING[data], first, dtype=np.int64).tolist()
            begins, ends = _LETTER[data[first]].tolist(), _LETTER[data[first + sizes - 1]].tolist()
            self.known.update(zip(new, map(Summary, units, characters, begins, ends), strict=True))
            self.size += len(data)
        return np.array([self.known[c] for c in chunks], np.int64).reshape(-1, 4)


class Cuts(NamedTuple):
    """For each text its units, and for both cuts the byte and the character they lie at."""

    units: np.ndarray
    at: np.ndarray  # (texts, 2)
    characters: np.ndarray  # (texts, 2)


def find_cuts(s: Slice, draws: np.ndarray, memory: ChunkMemory) -> Cuts:
    """Cuts each text after ``draw % (units + 1)`` units, for two draws a text, the lesser first."""
    starts = chunk_starts(s)
    raw = s.data.tobytes()
    first = np.searchsorted(starts, s.offsets)  # each text's first chunk
    summary = memory.summaries([raw[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)])
    begins_text = np.zeros(len(summary) + 1, bool)
    begins_text[first] = True
    # A letter run that goes on from the chunk before is no new unit.
    joined = np.zeros(len(summary), np.int64)
    joined[1:] = summary[:-1, 3] & summary[1:, 2] & ~begins_text[1:-1]
    units = np.concatenate([[0], np.cumsum(summary[:, 0] - joined)])
    characters = np.concatenate([[0], np.cumsum(summary[:, 1])])
    total = np.diff(units[first])
    wanted = np.sort(draws % (total + 1)[:, None], axis=1)
    at, before = np.empty_like(wanted), np.empty_like(wanted)
    for text in range(len(s)):
        for cut in (0, 1):
            unit = wanted[text, cut]
            if unit == total[text]:
                at[text, cut], before[text, cut] = s.offsets[text + 1], characters[first[text + 1]]
                continue
            unit += units[first[text]]
            chunk = int(np.searchsorted(units, unit, side="right")) - 1
            data = s.data[starts[chunk] : starts[chunk + 1]]
            places = np.flatnonzero(unit_starts(data))
            place = places[unit - units[chunk] + joined[chunk]]
            at[text, cut] = starts[chunk] + place
            before[text, cut] = characters[chunk] + np.count_nonzero(_LEADING[data[:place]])
    return Cuts(total, at, before - characters[first[:-1]][:, None])


_SCHEMA = "doc long, n long, form string, prefix_chars long, middle_chars long, output string"


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory = ChunkMemory()
    for batch in batches:
        for s in text_slices(batch.column(0)):
            doc, form, *draws = (batch.column(k).slice(s.first, len(s)) for k in range(1, 5))
            cuts = find_cuts(s, np.stack([d.to_numpy() for d in draws], axis=1), memory)
            raw, forms, output = s.data.tobytes(), form.to_pylist(), []
            bounds = zip(s.offsets[:-1].tolist(), *cuts.at.T.tolist(), s.offsets[1:].tolist(), strict=True)
            for kind, (start, a, b, end) in zip(forms, bounds, strict=True):
                prefix, middle, suffix = raw[start:a], raw[a:b], raw[b:end]
                if kind == "plain":
                    output.append(raw[start:end])
                elif kind == "psm":
                    output.append(b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
                else:
                    output.append(b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
            plain = np.array([kind == "plain" for kind in forms], bool)
            columns = [
                doc,
                pa.array(cuts.units),
                form,
                pa.array(cuts.characters[:, 0], mask=plain),
                pa.array(cuts.characters[:, 1] - cuts.characters[:, 0], mask=plain),
                pa.array(output, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """``id_column, n, form, prefix_chars, middle_chars, output``: every text rearranged.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: the text as it is. Plain are empty texts,
    texts that hold one of the three markers, and ``plain_percent`` of the others; of the
    rest, ``suffix_first_percent`` are ``spm``. Form and cuts follow from the seed and the
    id, so they are the same in every run and for every row of one id. A null text counts
    as empty; a null id draws like the empty string.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    doc = F.col(id_column).cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc.cast("string"), F.lit(""))), 256)
    rows = docs.select(text.alias("text"), doc.alias("doc"), digest.alias("digest"))

    def draw(k: int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker.decode()))
    form = (
        F.when((F.col("text") == "") | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = rows.select("text", "doc", form.alias("form"), draw(0).alias("a"), draw(1).alias("b"))
    return rows.mapInArrow(_rearrange, _SCHEMA).withColumnRenamed("doc", id_column)


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output of the given form."""
    parts = F.split(output, "<[PSM]>", -1)  # nothing, then the three parts in the form's order
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    )


def output_digests(filled: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Digests of the outputs and of the texts restored from them, to compare between systems."""
    return filled.select(
        id_column,
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
