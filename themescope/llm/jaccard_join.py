"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents link when the sets of their n-grams overlap enough; the job returns
every document with the smallest document it reaches over links. No link between
different texts is lost, and copies are never expanded into pairs:

1. One pass hashes each text's n-grams and keeps the set's size, a signature and a
   point: n-grams are hashed into groups, and each coordinate counts a group.
   Texts with equal sets share the signature and count as one from here on. The
   pass also adds up how often n-grams occur, in a table of fixed size.
2. Two sets that overlap enough must share one of their rarest n-grams, so each
   set announces these only. The sets that share one form a block.
3. The overlap of two sets is at most the sum of their coordinates' minima, and of
   a set and a node of an R-tree at most that with the node's upper corner. The
   sets of a block that pass this bound with each other fall into one family.
4. Within a family, the pairs that pass the bound are verified on the sets
   themselves. Large families are cut into tiles compared pairwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.llm.graph import connected_components
from themescope.llm.words import gather_ranges, mix, shingle_sets, text_slices
from themescope.session import cut_lineage, ship_package

# Counters of the n-gram frequency table: 4 MB, whatever the corpus.
COUNTERS = 1 << 20
SEGMENT = 1 << 14

# N-gram groups, that is dimensions of the indexed points. Fewer would not tell long
# texts apart: their counts all come close to the mean.
GROUPS = 256
LEAF = 32
FANOUT = 16

# Steps of a set's size in its name, for each factor of e.
SIZE_STEPS = 100

# Blocks up to this size are compared by a table of all bounds, not by a tree.
SMALL_BLOCK = 128

# Sets in a block up to which it is split into families here. A larger one counts as
# one family, which is then compared tile by tile.
LARGE_BLOCK = 20_000

# A family's n-grams held by one task: about 16 MB of hashes in each of two tiles.
TILE_NGRAMS = 2_000_000


_MEASURED = "doc long, n long, sig long, point binary, step long, segment int, counters binary"


def _signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 63-bit name of each set: its size in steps of 1 %, then a hash of its members.

    Names therefore sort by size.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    n = np.diff(first)
    hashes = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64)) >> np.uint64(12)
    steps = (np.log(np.maximum(n, 1)) * SIZE_STEPS).astype(np.uint64)
    return ((steps << np.uint64(52)) | hashes).view(np.int64)


def count_points(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The group counts of each set, from all sets end to end."""
    n = len(first) - 1
    group = (sets >> np.uint64(40)).astype(np.int64) % GROUPS
    owner = np.repeat(np.arange(n), np.diff(first))
    return np.bincount(owner * GROUPS + group, minlength=n * GROUPS).reshape(-1, GROUPS)


def _pack_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points as 8-bit coordinates, rounded up where a step above 1 is needed."""
    step = np.maximum(1, -(-points.max(1, initial=0) // 255))
    return (-(-points // step[:, None])).astype(np.uint8), step


def _measure(size: int):
    names = ["doc", "n", "sig", "point", "step", "segment", "counters"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        any_rows = False
        for batch in batches:
            for s in text_slices(batch.column(1)):
                any_rows = True
                sets, first = shingle_sets(s, size)
                counters += np.bincount((sets % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
                n = len(s)
                points, step = _pack_points(count_points(sets, first))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(s.first, n),
                        pa.array(np.diff(first)),
                        pa.array(_signatures(sets, first)),
                        pa.array([p.tobytes() for p in points], pa.binary()),
                        pa.array(step),
                        pa.nulls(n, pa.int32()),
                        pa.nulls(n, pa.binary()),
                    ],
                    names,
                )
        if any_rows:
            parts = counters.reshape(-1, SEGMENT)
            k = len(parts)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.nulls(k, pa.int64()) for _ in range(3)),
                    pa.nulls(k, pa.binary()),
                    pa.nulls(k, pa.int64()),
                    pa.array(np.arange(k, dtype=np.int32)),
                    pa.array([p.tobytes() for p in parts], pa.binary()),
                ],
                names,
            )

    return run


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part = np.frombuffer(counters, np.uint32).astype(np.uint64)
            total[segment] = total[segment] + part if segment in total else part
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
            ["segment", "counters"],
        )


def _frequency_ranks(measured: DataFrame) -> np.ndarray:
    """Frequency class of each counter, 0 for the rarest n-grams (16 bits each)."""
    segments = (
        measured.where("segment is not null")
        .select("segment", "counters")
        .repartition("segment")
        .mapInArrow(_add_counters, "segment int, counters binary")
    )
    counts = np.zeros(COUNTERS, np.uint64)
    for row in segments.collect():  # one row for each of COUNTERS / SEGMENT segments
        counts[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] = np.frombuffer(row.counters, np.uint64)
    levels = np.unique(counts)
    return (np.searchsorted(levels, counts) * 65535 // max(1, len(levels) - 1)).astype(np.uint16)


def _rarest(size: int, percent: int, ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = ranks.value, set()
        for batch in batches:
            for s in text_slices(batch.column(0)):
                sets, first = shingle_sets(s, size)
                n = np.diff(first)
                sigs = _signatures(sets, first)
                fresh = np.zeros(len(n), bool)
                for i, sig in enumerate(sigs.tolist()):
                    if n[i] and sig not in seen:  # a task announces equal sets once
                        seen.add(sig)
                        fresh[i] = True
                owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
                rank = table[(sets % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.argsort((owner << np.uint64(16)) | rank, kind="stable")
                take = np.where(fresh, n - (n * percent + 99) // 100 + 1, 0)
                picked = order[gather_ranges(first[:-1], take)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets[picked].view(np.int64)), pa.array(np.repeat(sigs, take))], ["ngram", "sig"]
                )

    return run


def _key_of(members: np.ndarray) -> np.ndarray:
    return mix(members.view(np.uint64) ^ np.uint64(0x2545F4914F6CDD1D))


def _blocks(percent: int):
    """From rows sorted by n-gram and set: the members of every block of two or more.

    A block ends where the next set is too large to link with any before it. N-grams
    shared by the same sets give one block, named by a hash of its members. A block
    too large to wait for is named by its n-gram.
    """
    widest = int(np.log(100 / percent) * SIZE_STEPS) + 1

    def rows(block: np.ndarray, sig: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(sig)], ["block", "sig"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram, sig = np.zeros(0, np.int64), np.zeros(0, np.int64)
        large = None  # the n-gram whose rows are passed on as they come
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                ngram = np.concatenate([ngram, batch.column(0).to_numpy()])
                sig = np.concatenate([sig, batch.column(1).to_numpy()])
            if not len(ngram):
                continue
            fresh = np.ones(len(ngram), bool)
            fresh[1:] = (ngram[1:] != ngram[:-1]) | (sig[1:] != sig[:-1])
            ngram, sig = ngram[fresh], sig[fresh]
            passing = int(np.searchsorted(ngram, large, side="right")) if large is not None and ngram[0] == large else 0
            if passing:
                yield rows(_key_of(ngram[:passing]), sig[:passing])
                ngram, sig = ngram[passing:], sig[passing:]
            last = len(ngram) if batch is None or not len(ngram) else int(np.searchsorted(ngram, ngram[-1]))
            size = sig[:last] >> 52
            apart = (ngram[1:last] != ngram[: max(last - 1, 0)]) | (np.diff(size) > widest)
            starts = np.flatnonzero(np.append(True, apart)) if last else np.zeros(0, np.int64)
            if len(starts):
                sizes = np.diff(np.append(starts, last))
                names = np.add.reduceat(_key_of(sig[:last]), starts)
                _, first = np.unique(names, return_index=True)
                first = first[sizes[first] > 1]
                yield rows(np.repeat(names[first], sizes[first]), sig[gather_ranges(starts[first], sizes[first])])
            ngram, sig = ngram[last:], sig[last:]
            if len(ngram) > LARGE_BLOCK:
                large = ngram[0]
                yield rows(_key_of(ngram), sig)
                ngram, sig = ngram[:0], sig[:0]

    return run


class CountTree:
    """R-tree over points of group counts, packed by size and leading coordinate.

    Each node keeps its upper corner and its smallest set size.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        by_size = np.argsort(sizes, kind="stable")
        slab = np.empty(len(sizes), np.int64)
        slab[by_size] = np.arange(len(sizes)) // (LEAF * FANOUT)
        self.order = np.lexsort((points[:, 0], slab))
        self.points, self.sizes = points[self.order].astype(np.int32), sizes[self.order]
        self.leaves = self._pack(self.points, self.sizes, LEAF)
        self.roots = self._pack(*self.leaves, FANOUT)

    @staticmethod
    def _pack(corners: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(corners), width)
        return np.maximum.reduceat(corners, starts), np.minimum.reduceat(sizes, starts)

    def search(self, i: int, percent: int) -> np.ndarray:
        """Positions after ``i`` whose overlap bound with point ``i`` suffices."""
        point, size = self.points[i], self.sizes[i]

        def passing(corners: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
            bound = np.minimum(corners[at], point).sum(1)
            return at[(100 + percent) * bound >= percent * (sizes[at] + size)]

        roots = passing(*self.roots, np.arange(i // (LEAF * FANOUT), len(self.roots[0])))
        leaves = (roots[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        leaves = passing(*self.leaves, leaves[leaves < len(self.leaves[0])])
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        return passing(self.points, self.sizes, at[(at > i) & (at < len(self.points))])


def bound_families(points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Links, as pairs of positions, that join all sets whose bounds suffice."""
    n = len(sizes)
    if n <= SMALL_BLOCK:
        bound = np.minimum(points[:, None], points[None]).sum(2)
        near = (100 + percent) * bound >= percent * (sizes[:, None] + sizes[None])
        search, order = (lambda i: np.flatnonzero(near[i])), np.arange(n)
    else:
        tree = CountTree(points, sizes)
        search, order = (lambda i: tree.search(i, percent)), tree.order
    family, links = np.arange(n), []
    for i in range(n):
        found = search(i)
        for j in found[np.unique(family[found], return_index=True)[1]]:
            if family[j] != family[i]:
                links.append((order[i], order[j]))
                family[family == family[j]] = family[i]
    return np.array(links, np.int64).reshape(-1, 2)


def _split_blocks(percent: int):
    """From rows (block, sig, n, step, point) sorted by block: links into families."""

    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack([a, b], 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def split(rows: pa.Table) -> pa.RecordBatch:
        block, sig, n, step = (rows.column(k).to_numpy() for k in range(4))
        points = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint8).reshape(-1, GROUPS) * step[:, None].astype(np.int32)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        sizes = np.diff(np.append(starts, len(block)))
        leader = np.repeat(starts, sizes)
        near = (100 + percent) * np.minimum(points, points[leader]).sum(1) >= percent * (n + n[leader])
        a, b = [sig[near]], [sig[leader[near]]]
        for k in np.flatnonzero((sizes > 2) & (np.add.reduceat(~near, starts) > 0)):
            own = slice(starts[k], starts[k] + sizes[k])
            pairs = bound_families(points[own], n[own], percent)
            a.append(sig[own][pairs[:, 0]])
            b.append(sig[own][pairs[:, 1]])
        return links(np.concatenate(a), np.concatenate(b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        large = None  # the block that counts as one family, and its first set
        for batch in itertools.chain.from_iterable([b.slice(k, LARGE_BLOCK) for k in range(0, b.num_rows, LARGE_BLOCK)] for b in batches):
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            block = rows.column(0).to_numpy()
            if large is not None:
                own = int(np.searchsorted(block, large[0], side="right"))
                sig = rows.column(1).to_numpy()[:own]
                yield links(sig, np.full(own, large[1]))
                rows, block = rows.slice(own), block[own:]
                if not len(block):
                    continue
            last = int(np.searchsorted(block, block[-1])) if len(block) else 0
            if last:
                yield split(rows.slice(0, last))
            waiting, large = rows.slice(last), None
            if waiting.num_rows > LARGE_BLOCK:
                sig = waiting.column(1).to_numpy()
                yield links(sig, np.full(len(sig), sig[0]))
                waiting, large = None, (block[-1], sig[0])
        if waiting is not None and waiting.num_rows:
            yield split(waiting)

    return run


def link_sets(sets: list[np.ndarray], tiles: np.ndarray, percent: int) -> np.ndarray:
    """Component of each set, as the position of one of its members.

    Sets are sorted arrays without repeats and not empty. With two tiles, only
    pairs across them are compared.
    """
    sizes = np.array([len(x) for x in sets])
    tree = CountTree(count_points(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])), sizes)
    across = tiles.min() != tiles.max()
    ordered = [sets[k] for k in tree.order]
    tile = tiles[tree.order]
    flat = np.concatenate(ordered)
    first = np.concatenate([[0], np.cumsum(tree.sizes)])
    component = np.arange(len(sets))
    for i, own in enumerate(ordered):
        found = tree.search(i, percent)
        found = found[component[found] != component[i]]
        if across:
            found = found[tile[found] != tile[i]]
        if not len(found):
            continue
        sizes = tree.sizes[found]
        values = flat[gather_ranges(first[found], sizes)]
        hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        overlap = np.add.reduceat(hit, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
        for j in found[(100 + percent) * overlap >= percent * (sizes + len(own))]:
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
    out = np.empty(len(sets), np.int64)
    out[tree.order] = tree.order[component]
    return out


def _link_family(percent: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in pdf["ngrams"]]
        sig = pdf["sig"].to_numpy()
        root = sig[link_sets(sets, pdf["tile"].to_numpy(), percent)]
        return pd.DataFrame({"a": sig[root != sig], "b": root[root != sig]})

    return run


def _read_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in text_slices(batch.column(0)):
                sets, first = shingle_sets(s, size)
                rest = [batch.column(k).slice(s.first, len(s)) for k in range(1, batch.num_columns)]
                ngrams = pa.array([sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([ngrams, *rest], ["ngrams", *batch.schema.names[1:]])

    return run


def ngram_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Every document with the size of its n-gram set and its near-duplicate group.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of
    fewer than ``size`` words has all its words as its one n-gram; a text without
    words, or null, has an empty set and links with nothing. Two documents link
    when their sets' intersection is at least ``percent`` % of their union.

    Returns ``id_column, n_shingles, component_id``: the smallest id reachable by
    links, the document's own included. Ids are unique integers; other columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    measured = cut_lineage(
        texts.mapInArrow(_measure(size), _MEASURED), "ngram-sets"
    )
    points = measured.where("segment is null").select("doc", "n", "sig")
    ranks = spark.sparkContext.broadcast(_frequency_ranks(measured))

    announced = texts.select("text").mapInArrow(_rarest(size, percent, ranks), "ngram long, sig long")
    blocks = announced.repartition("ngram").sortWithinPartitions("ngram", "sig").mapInArrow(_blocks(percent), "block long, sig long")
    located = measured.where("n > 0").groupBy("sig").agg(F.first("n").alias("n"), F.first("step").alias("step"), F.first("point").alias("point"))
    sharing = (
        blocks.distinct()
        .join(located, "sig")
        .select("block", "sig", "n", "step", "point")
        .repartition("block")
        .sortWithinPartitions("block", "sig")
        .mapInArrow(_split_blocks(percent), "a long, b long")
    )
    inner = connected_components(sharing)
    families = inner.select(F.col("node").alias("sig"), F.col("root").alias("family")).unionByName(
        inner.select(F.col("root").alias("sig"), F.col("root").alias("family")).distinct()
    )

    members = points.groupBy("sig").agg(F.min("doc").alias("doc"), F.first("n").alias("n")).join(families, "sig")
    tiles = members.groupBy("family").agg(F.ceil(F.sum("n") / TILE_NGRAMS).cast("int").alias("tiles"))
    members = members.join(tiles, "family").select(
        "doc", "sig", "family", "tiles", F.expr("cast(pmod(xxhash64(sig), tiles) as int)").alias("tile")
    )
    sets = (
        texts.join(members, "doc")
        .select("text", "sig", "family", "tiles", "tile")
        .mapInArrow(_read_sets(size), "ngrams binary, sig long, family long, tiles int, tile int")
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("ngrams", "sig", "family", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    )
    links = sets.groupBy("family", "i", "j").applyInPandas(_link_family(percent), "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("sig"), F.col("root").alias("group"))

    placed = points.join(groups, "sig", "left").select("doc", "n", F.coalesce("group", "sig").alias("group"))
    smallest = placed.where("n > 0").groupBy("group").agg(F.min("doc").alias("smallest"))
    return placed.join(smallest, "group", "left").select(
        F.col("doc").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc")).alias("component_id"),
    )
