"""N-gram Jaccard groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from themescope.llm import jaccard_join
from themescope.llm.graph import connected_components
from themescope.llm.jaccard_join import ngram_components

SCHEMA = "doc_id long, text string, n long, sig string"


def ngrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def all_pairs(rows):
    sets = {i: ngrams(t) for i, t in rows}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in ids}


def made_up_rows(seed):
    """Invented word sequences: copies with a few words changed, odd and very long texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", "  \n\t", "one", "One", "one two three", "ONE two\nthree", "a b c", "x" * 5000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 6, 30, 80, 200]))
        for _ in range(rng.randint(1, 6)):
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        texts.append(passage + " " + " ".join(rng.choices(vocabulary, k=20)))
    texts.append(" ".join(rng.choices(vocabulary, k=20000)))
    texts += texts[:12]
    rng.shuffle(texts)
    return [(i * 3 - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile", [2_000_000, 300])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE_NGRAMS", tile)
    rows = made_up_rows(tile)
    docs = spark.createDataFrame([(i, t, 7, "extra") for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs).collect()}
    assert got == all_pairs(rows)


def test_similarity_on_the_edge(spark):
    base = [f"t{k}" for k in range(49)]  # 45 shingles
    rows = [(1, " ".join(base)), (2, " ".join([*base[:-5], *"abcde"])), (3, " ".join([*base[:-6], *"fghijk"]))]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs).collect()}
    assert got == all_pairs(rows) == {1: (45, 1), 2: (45, 1), 3: (45, 3)}


def test_no_documents(spark):
    assert ngram_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(101, 161)}, **{k: 7 for k in range(200, 260)}, 9: 8}


def test_tree_search_misses_no_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = []
    for _ in range(700):
        keep = rng.random(300) < rng.uniform(0.7, 1)
        extra = rng.integers(0, 1 << 63, rng.integers(0, 60), dtype=np.uint64)
        sets.append(np.unique(np.concatenate([base[keep], extra])))
    sizes = np.array([len(x) for x in sets])
    tree = jaccard_join.CountTree(jaccard_join.count_points(np.concatenate(sets), np.append(0, np.cumsum(sizes))), sizes)
    for i in range(0, 700, 50):
        own, found = sets[tree.order[i]], set(tree.search(i, 80).tolist())
        for j in range(i + 1, 700):
            other = sets[tree.order[j]]
            both = len(np.intersect1d(own, other, assume_unique=True))
            assert 180 * both < 80 * (len(own) + len(other)) or j in found


@pytest.mark.parametrize(("small", "large", "batch"), [(128, 20_000, 1000), (2, 20_000, 7), (128, 5, 3)])
def test_blocks_keep_similar_sets_in_one_family(monkeypatch, small, large, batch):
    """Blocks of all sizes, cut over batches, against a comparison of all sets."""
    monkeypatch.setattr(jaccard_join, "SMALL_BLOCK", small)
    monkeypatch.setattr(jaccard_join, "LARGE_BLOCK", large)
    rng = np.random.default_rng(large + batch)
    sets = []
    for _ in range(12):
        base = rng.integers(0, 1 << 63, rng.integers(5, 90), dtype=np.uint64)
        sets += [np.unique(np.append(base[rng.random(len(base)) < 0.95], base[:1])) for _ in range(rng.integers(1, 12))]
    first = np.append(0, np.cumsum([len(x) for x in sets]))
    flat = np.concatenate(sets)
    sig = jaccard_join._signatures(flat, first)
    points, step = jaccard_join._pack_points(jaccard_join.count_points(flat, first))
    rows = sorted(zip(flat.view(np.int64).tolist(), np.repeat(sig, np.diff(first)).tolist(), strict=True))

    def batches(rows, types):
        for k in range(0, len(rows), batch):
            part = zip(*rows[k : k + batch], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(part, types, strict=True)], [str(i) for i in range(len(types))])

    blocks = {r for b in jaccard_join._blocks(80)(batches(rows, [pa.int64()] * 2)) for r in zip(*b.to_pydict().values(), strict=True)}
    place = {s: k for k, s in enumerate(sig.tolist())}
    located = [(b, s, len(sets[place[s]]), int(step[place[s]]), points[place[s]].tobytes()) for b, s in sorted(blocks)]
    root = {s: s for s in place}
    for b in jaccard_join._split_blocks(80)(batches(located, [pa.int64()] * 4 + [pa.binary()])):
        for x, y in zip(*b.to_pydict().values(), strict=True):
            root = {k: root[y] if v == root[x] else v for k, v in root.items()}
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 180 * len(np.intersect1d(x, y)) >= 80 * (len(x) + len(y)):
                assert root[int(sig[i])] == root[int(sig[j])]


def one_block(sets, batch):
    """Rows of one block whose sets have no n-gram group in common, in batches."""
    for k in range(0, sets, batch):
        own = range(k, min(k + batch, sets))
        points = [bytes(np.eye(jaccard_join.GROUPS, dtype=np.uint8)[i % jaccard_join.GROUPS]) for i in own]
        columns = [pa.array([5] * len(own)), pa.array(own), pa.array([1] * len(own)), pa.array([1] * len(own)), pa.array(points)]
        yield pa.RecordBatch.from_arrays(columns, ["block", "sig", "n", "step", "point"])


def test_large_block_over_many_batches_is_one_family(monkeypatch):
    monkeypatch.setattr(jaccard_join, "LARGE_BLOCK", 5)
    links = [x for b in jaccard_join._split_blocks(80)(one_block(60, 3)) for x in zip(*b.to_pydict().values(), strict=True)]
    assert {a for a, _ in links} == set(range(60))
    assert {b for _, b in links} == {0}


def test_blocks_are_split_while_rows_arrive(monkeypatch):
    monkeypatch.setattr(jaccard_join, "LARGE_BLOCK", 5)
    read = []
    next(jaccard_join._split_blocks(80)(read.append(b) or b for b in one_block(60, 3)))
    assert len(read) == 2
