"""Near-duplicate vectors found by sorting along random projections.

Each pass gives every vector a string of random hash bits, the signs of its
projections, and sorts the vectors of a label by it. Similar vectors agree on the
leading bits and land close together, so each is compared only with the vectors
just before it. What one pass misses another finds, and passes go on until they join
almost nothing new, so dense and large tables get more of them. Links are then counted inside each group, over all of its pairs: large
groups are cut into tiles compared pairwise, which return counts and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.llm.graph import connected_components
from themescope.session import cut_lineage, ship_package

# Passes of the first round. Each later round makes as many as all before it.
PASSES = 10
WINDOW = 96

# A round is the last one if it made no more than this share of all joins.
NEW_SHARE = 0.02

SEED = 17

# Vectors of a group in one tile; a task holds two tiles.
TILE = 4096


def _sort_codes(passes: range):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                vectors = part.column(2)
                sizes = np.diff(vectors.offsets.to_numpy())
                for size in np.unique(sizes).tolist():
                    rows = np.flatnonzero(sizes == size)
                    own = part.take(pa.array(rows))
                    x = own.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                    if size not in planes:
                        planes[size] = [np.random.default_rng([SEED, size, k]).standard_normal((size, 63)) for k in passes]
                    for k, plane in zip(passes, planes[size], strict=True):
                        bits = (x / np.abs(x).max(1, keepdims=True)) @ plane > 0
                        code = (bits.astype(np.int64) << np.arange(62, -1, -1)).sum(1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), k, np.int32)), pa.array(code), *own.columns],
                            ["pass", "code", *batch.schema.names],
                        )

    return run


def _unit_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 and filled up with zeros, and their own sizes."""
    sizes = np.diff(vectors.offsets.to_numpy())
    x = np.zeros((len(sizes), int(sizes.max())))
    x[np.arange(x.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.sqrt((x * x).sum(1, keepdims=True))
    return x, sizes


def _compare_neighbours(window: int, threshold: float):
    """From sorted rows (pass, code, vec, label, vector): pairs that join all similar ones.

    A pair is left out where the nearest similar vector before ``a`` links with ``b``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                x, sizes = _unit_vectors(part.column(4))
                group = np.stack([part.column(0).to_numpy(), part.column(3).to_numpy(), sizes], 1).astype(np.int64)
                ids = part.column(2).to_numpy()
                if before is None:
                    before = (x[:0], group[:0], ids[:0])
                wide = max(x.shape[1], before[0].shape[1])
                x, old = (np.pad(v, ((0, 0), (0, wide - v.shape[1]))) for v in (x, before[0]))
                every_x = np.concatenate([old, x])
                every_group, every_id = np.concatenate([before[1], group]), np.concatenate([before[2], ids])
                n = len(every_x)
                linked = (every_x @ every_x.T >= threshold) & np.tri(n, k=-1, dtype=bool) & ~np.tri(n, k=-window - 1, dtype=bool)
                a, b = np.nonzero(linked)
                apart = (every_group[a] != every_group[b]).any(1)
                linked[a[apart], b[apart]] = False
                own = linked[len(old) :]
                nearest = n - 1 - own[:, ::-1].argmax(1)
                a, b = np.nonzero(own & ~linked[nearest])
                pairs = np.sort(np.stack([ids[a], every_id[b]], 1), axis=1)
                before = (every_x[-window:], every_group[-window:], every_id[-window:])
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["a", "b"])

    return run


def _count_links(threshold: float):
    """From rows (root, i, j, tile, vec, copies, vector) sorted by the first three: how
    many vectors each one links with in its own tile, or in the other one of two."""

    def count(rows: pa.Table) -> pa.RecordBatch:
        root, i, j, tile, vec, copies = (rows.column(k).to_numpy() for k in range(6))
        x, _ = _unit_vectors(pa.concat_arrays(rows.column(6).chunks))
        starts = np.flatnonzero(np.append(True, (np.diff(root) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)))
        sizes = np.diff(np.append(starts, len(root)))
        first, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
        linked = np.zeros(len(root), np.int64)
        for start in range(0, len(root), 512):
            own = slice(start, min(start + 512, len(root)))
            near = slice(first[start], end[own.stop - 1])
            similar = (x[own] @ x[near].T >= threshold) & (first[own, None] == first[near]) & (vec[own, None] != vec[near])
            similar &= (i == j)[own, None] | (tile[own, None] != tile[near])
            linked[own] = similar @ copies[near]
        return pa.RecordBatch.from_arrays([pa.array(vec), pa.array(linked)], ["a", "linked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            keys = np.stack([rows.column(k).to_numpy() for k in range(3)], 1)
            other = np.flatnonzero((keys != keys[-1]).any(1))
            last = int(other[-1]) + 1 if len(other) else 0
            if last:
                yield count(rows.slice(0, last))
            waiting = rows.slice(last)
        if waiting is not None:
            yield count(waiting)

    return run


def _joined_groups(groups: DataFrame, links: DataFrame) -> tuple[DataFrame, int]:
    """The groups (``node, root``) after joining those that ``links`` connect, and how many
    roots that took."""
    ends = {end: groups.toDF(end, f"root_{end}") for end in ("a", "b")}
    between = links.join(ends["a"], "a", "left").join(ends["b"], "b", "left")
    between = between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")).where("a <> b")
    joined = connected_components(between)
    moved = groups.join(joined.toDF("root", "new_root"), "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
    return cut_lineage(moved.unionByName(joined), "vector-groups"), joined.count()


def similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.98,
    passes: int = PASSES,
    window: int = WINDOW,
) -> DataFrame:
    """Links and groups of vectors of one label whose cosine reaches ``threshold``.

    Returns ``id_column, n_links, component_id, kept`` for every row: the number of
    other vectors it links with directly, the smallest id reachable by links, and
    whether that is its own. Vectors without a label, and vectors that are null,
    empty, zero or hold a null or non-finite component, link with nothing. Equal
    vectors count as one while searching and all link with each other. Every link is
    verified in double precision. Links are counted over all pairs of a group; a group
    is split only where no pair across comes within ``window`` places in any pass.
    ``passes`` are made first, then as many again, and so on, until a round makes almost
    none of the joins.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"),
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    marked = rows.withColumn("usable", usable)
    good = marked.where("usable").drop("usable")
    distinct = cut_lineage(
        good.groupBy("label", "vector").agg(F.min("vec").alias("first_vec"), F.count("*").alias("copies")), "vectors"
    )
    order = ["pass", "label", "code", "vec"]
    code_schema = f"pass int, code long, vec long, label long, vector {dict(rows.dtypes)['vector']}"
    groups, done = spark.createDataFrame([], "node long, root long"), 0
    while True:
        these = range(done, 2 * done or passes)
        codes = distinct.select(F.col("first_vec").alias("vec"), "label", "vector").mapInArrow(_sort_codes(these), code_schema)
        found = (
            codes.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInArrow(_compare_neighbours(window, threshold), "a long, b long")
        )
        groups, joined = _joined_groups(groups, cut_lineage(found.distinct(), "vector-links"))
        if done and joined <= NEW_SHARE * groups.count():
            break
        done = these.stop

    groups = groups.withColumnRenamed("node", "a")
    placed = distinct.withColumnRenamed("first_vec", "a").join(groups, "a", "left").withColumn("root", F.coalesce("root", "a"))
    tiles = placed.groupBy("root").agg(F.count("*").alias("n")).where("n > 1").select("root", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    key = ["root", "i", "j"]
    linked = (
        placed.join(tiles, "root")
        .withColumn("tile", F.expr("cast(pmod(xxhash64(a), tiles) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "a", "copies", "vector")
        .repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(_count_links(threshold), "a long, linked long")
        .groupBy("a")
        .agg(F.sum("linked").alias("linked"))
    )
    found = (
        placed.join(linked, "a", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            F.col("root").alias("component_id"),
        )
    )
    linked_rows = good.join(found, ["label", "vector"]).select("vec", "n_links", "component_id")
    alone = marked.where("not usable").select("vec", F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component_id"))
    return linked_rows.unionByName(alone).select(
        F.col("vec").alias(id_column), "n_links", "component_id", (F.col("vec") == F.col("component_id")).alias("kept")
    )
