"""Best-fit packing of documents into training sequences of several lengths.

Documents are packed longest first. Each goes into the open sequence that it fills
best. Where none has room, a new sequence is opened at the permitted length that
costs least for each token it can still be filled with, and in the end every
sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.session import ship_package

LENGTHS = (512, 1024, 2048, 4096, 8192)

# Cost of a sequence besides its tokens, in tokens.
OVERHEAD = 16

# Pieces packed together. Groups of this size waste next to nothing at their ends.
GROUP_PIECES = 100_000


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packs pieces of the given sizes, each from 1 to the greatest length.

    Returns each piece's sequence and offset in it, and each sequence's length.
    """
    lengths = np.array(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    ordered = sizes[order]
    # left[k]: tokens in pieces from the k-th longest on.
    left = np.append(np.cumsum(ordered[::-1])[::-1], 0)
    ascending = -ordered
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    capacity: list[int] = []
    used: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set where a sequence has room for r tokens
    for k, size in enumerate(ordered.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            able = lengths[lengths >= size]
            smaller = np.maximum(np.searchsorted(ascending, size - able), k + 1)  # first piece that fits beside it
            filled = size + np.minimum(able - size, left[np.minimum(smaller, len(ordered))])
            room = int(able[np.argmin((able + overhead) / filled)])
            chosen = len(capacity)
            capacity.append(room)
            used.append(0)
        bins[order[k]], offsets[order[k]] = chosen, used[chosen]
        used[chosen] += size
        room -= size
        if room:
            by_room.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    return bins, offsets, lengths[np.searchsorted(lengths, np.array(used, np.int64))]


def _pack_groups(lengths: Sequence[int], overhead: int, group_pieces: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            nonlocal number
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting.clear()
            size = rows.column("size").to_numpy()
            empty = size == 0
            bins, offsets, sizes = pack(size[~empty], lengths, overhead)
            placed = np.zeros((3, len(size)), np.int64)
            placed[:, ~empty] = bins + number, offsets, sizes[bins]
            columns = [*rows.columns, *(pa.array(x, mask=empty) for x in placed)]
            number += len(sizes)
            return pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "sequence_id", "offset", "sequence_length"])

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= group_pieces:
                yield flush()
        if waiting:
            yield flush()

    return run


def pack_documents(
    sizes: DataFrame,
    id_column: str = "doc_id",
    size_column: str = "n_tokens",
    lengths: Sequence[int] = LENGTHS,
    overhead: int = OVERHEAD,
) -> DataFrame:
    """Places every document's tokens in training sequences.

    Returns one row for each piece: ``id_column, start, size`` (the piece's first token
    and number of tokens), ``sequence_id, offset, sequence_length``. Documents longer
    than the greatest length are cut into pieces of it and a rest. A document without
    tokens, or with a null size, has one piece of size 0 in no sequence.
    """
    ship_package(sizes.sparkSession)
    longest = max(lengths)
    rows = sizes.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.col(size_column).cast("long"), F.lit(0)).alias("n"))
    last = F.greatest(F.col("n") - 1, F.lit(0))
    pieces = rows.select("doc", "n", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(longest).cast("long"))).alias("start"))
    pieces = pieces.select("doc", "start", F.greatest(F.least(F.lit(longest), F.col("n") - F.col("start")), F.lit(0)).cast("long").alias("size"))
    schema = "doc long, start long, size long, sequence_id long, offset long, sequence_length long"
    return (
        pieces.repartition(F.xxhash64("doc", "start"))
        .sortWithinPartitions(F.xxhash64("doc", "start"), "doc", "start", "size")
        .mapInArrow(_pack_groups(tuple(lengths), overhead, GROUP_PIECES), schema)
        .withColumnRenamed("doc", id_column)
    )
