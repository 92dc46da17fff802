"""Ranked lexical search: for each query text, the documents that share its rarest words.

Documents are read once and reduced to the words that any query uses. Many documents
are then alike: those with equal word counts and an equal length measure form one
class, whose members all have the same score. Each class is scored once, and only the
best classes of a query are turned back into documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themescope.llm.words import LOWER, Slice, gather_ranges, hash_ranges, text_slices
from themescope.operators.sizing import bounded_broadcast
from themescope.session import cut_lineage, ship_package

# Terms are runs of ASCII letters and digits and of all other non-ASCII characters.
_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Bytes of query text handled in one pass over the documents; what workers hold of the
# queries is bounded by it. Longer query tables take more passes.
QUERY_BYTES = 64_000_000

# Classes scored together, and the most scores held for them at once.
SCORED_ROWS = 4096
SCORED_CELLS = 10_000_000


class Terms:
    """The words of the queries, numbered, for look-up by hash and comparison in full."""

    def __init__(self, words: list[str]):
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        starts = np.cumsum(sizes) - sizes
        hashes = hash_ranges(data, starts, starts + sizes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.numbers = hashes[order], order
        self.data, self.starts, self.sizes = data, starts, sizes

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each byte range's word, or -1."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.hashes) or not len(starts):
            return found
        hashes = hash_ranges(data, starts, ends)
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        place = np.flatnonzero(self.hashes[at] == hashes)
        number, size = self.numbers[at[place]], (ends - starts)[place]
        same = self.sizes[number] == size
        place, number, size = place[same], number[same], size[same]
        if len(place):
            equal = data[gather_ranges(starts[place], size)] == self.data[gather_ranges(self.starts[number], size)]
            same = np.logical_and.reduceat(equal, np.cumsum(size) - size)
            found[place[same]] = number[same]
        return found


def term_counts(s: Slice, terms: Terms) -> tuple[np.ndarray, list[bytes]]:
    """For each text its number of terms, and the query words in it as packed pairs of
    32-bit integers (word number, occurrences) in ascending order."""
    data = LOWER[s.data]
    inside = _TERM[data]
    edge = np.ones(len(data) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[s.offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    if len(starts):
        kept = inside[starts]
        starts, ends = starts[kept], ends[kept]
    first = np.searchsorted(starts, s.offsets)
    number = terms.find(data, starts, ends)
    text = np.repeat(np.arange(len(s)), np.diff(first))
    keys, counts = np.unique((text << 32 | number)[number >= 0], return_counts=True)
    pairs = np.stack([keys & 0xFFFFFFFF, counts], axis=1).astype("<u4")
    bounds = np.searchsorted(keys, np.arange(len(s) + 1) << 32).tolist()
    return np.diff(first), [pairs[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _count_terms(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(shared.value)
        for batch in batches:
            for s in text_slices(batch.column(1)):
                n, vectors = term_counts(s, terms)
                columns = [batch.column(0).slice(s.first, len(s)), pa.array(n), pa.array(vectors, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "vector"])

    return run


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")[::2]
        term, df = np.unique(numbers, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int64)), pa.array(df.astype(np.int64))], ["term", "df"])


def _best_classes(shared, k: int):
    """Scores classes and returns each query's ``k`` best of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, first, items, n_items = shared.value
        best: list[list[tuple]] = [[] for _ in range(n_items)]  # (-score, first document, vector, m)

        def score(rows: pa.RecordBatch) -> None:
            vectors, m, docs = rows.column(0).to_pylist(), rows.column(1).to_numpy(), rows.column(2).to_numpy()
            pairs = np.frombuffer(b"".join(vectors), "<u4").reshape(-1, 2).astype(np.int64)
            owner = np.repeat(np.arange(len(vectors)), [len(v) // 8 for v in vectors])
            term, tf = pairs.T
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[owner]))
            order = np.argsort(term, kind="stable")
            term, gain, owner = term[order], gain[order], owner[order]
            cuts = np.flatnonzero(np.diff(term, prepend=-1, append=-1)).tolist()
            scores = np.zeros((n_items, len(vectors)), np.int64)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):  # one pass for each query word of these classes
                using = items[first[term[a]] : first[term[a] + 1]]
                scores[using[:, None], owner[a:b]] += gain[a:b]
            for item in np.flatnonzero(scores.any(axis=1)).tolist():
                row, kept = scores[item], best[item]
                floor = max(-kept[-1][0], 1) if len(kept) == k else 1
                places = np.flatnonzero(row >= floor)
                if len(places) > k:
                    places = places[np.lexsort((docs[places], -row[places]))[:k]]
                found = [(-int(row[p]), int(docs[p]), vectors[p], int(m[p])) for p in places.tolist()]
                best[item] = sorted(kept + found)[:k]

        step = max(1, min(SCORED_ROWS, SCORED_CELLS // max(n_items, 1)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                score(batch.slice(start, step))
        rows = [(item, -score, vector, m, doc) for item, kept in enumerate(best) for score, doc, vector, m in kept]
        if rows:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "score", "vector", "m", "first_doc"])

    return run


def _search(docs: DataFrame, query_terms: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for queries whose terms fit in a worker's memory."""
    context = docs.sparkSession.sparkContext
    pairs = query_terms.toPandas()  # QUERY_BYTES of text at most, or one query
    words, number = np.unique(pairs["term"].to_numpy(str).astype(object), return_inverse=True)
    item_ids, item = np.unique(pairs["item_id"].to_numpy(np.int64), return_inverse=True)

    counted = cut_lineage(docs.mapInArrow(_count_terms(context.broadcast(words.tolist())), "doc long, n long, vector binary"), "query-words")
    total = counted.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    found = counted.where("length(vector) > 0 and doc is not null")
    frequency = (
        counted.where("length(vector) > 0").select("vector").mapInArrow(_document_frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    )
    # One row for each query word.
    weighted = frequency.select("term", F.floor(1000 * F.log((2 * F.lit(total.docs) + 2) / (2 * F.col("df") + 1))).alias("weight")).toPandas()
    weights = np.zeros(len(words), np.int64)
    weights[weighted["term"].to_numpy(np.int64)] = weighted["weight"].to_numpy(np.int64)
    order = np.argsort(number, kind="stable")
    index = context.broadcast((weights, np.searchsorted(number[order], np.arange(len(words) + 1)), item[order], len(item_ids)))

    # Decimals, because the product can pass 64 bits for very long documents.
    length = F.expr(f"10 + cast(cast({90 * total.docs} as decimal(24, 0)) * cast(n as decimal(12, 0)) div {total.terms} as long)")
    members = found.select("doc", "vector", length.alias("m"))
    classes = members.groupBy("vector", "m").agg(F.min("doc").alias("first_doc")).select("vector", "m", "first_doc")
    scored = classes.mapInArrow(_best_classes(index, k), "item long, score long, vector binary, m long, first_doc long")
    order_classes = Window.partitionBy("item").orderBy(F.desc("score"), "first_doc")
    best = cut_lineage(scored.withColumn("place", F.row_number().over(order_classes)).where(F.col("place") <= k).drop("place", "first_doc"), "best-classes")

    # No query needs more than the first k members of a class.
    chosen = bounded_broadcast(best.select("vector", "m").distinct())  # so members are thinned out before they move
    by_id = Window.partitionBy("vector", "m").orderBy("doc")
    first = members.join(chosen, ["vector", "m"], "left_semi").withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
    order_docs = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = best.join(first, ["vector", "m"]).withColumn("rank", F.row_number().over(order_docs)).where(F.col("rank") <= k)
    ids = F.lit(item_ids.tolist()).cast("array<long>")
    return ranked.select(F.element_at(ids, (F.col("item") + 1).cast("int")).alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """``query_id_column, rank, id_column, score``: each query's ``k`` best documents.

    A document scores for every distinct query word it holds: more for words that few
    documents have, for repeats (with less and less effect) and for being short. Scores
    are integers; equal ones go by ascending id. Only scores above 0 count, so a query
    may have fewer documents, or none.

    All documents with a word enter the statistics. Rows without an id are never
    returned; rows that share one each take a rank. Query rows that share an id are one
    query; those without an id or without words have no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    items = queries.select(F.col(query_id_column).cast("long").alias("item_id"), F.col(query_text_column).alias("text")).where("item_id is not null")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", letters, letters.lower())
    terms = items.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"({TERM_PATTERN})"), 1)).alias("term")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    parts = [_search(rows, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p), k) for p in range(passes)]
    result = reduce(DataFrame.unionAll, parts)
    return result.select(F.col("item_id").alias(query_id_column), "rank", F.col("doc_id").alias(id_column), "score")
