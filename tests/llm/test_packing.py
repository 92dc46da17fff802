"""Every token lands in one sequence, and little room is wasted."""

import numpy as np
import pytest

from themescope.llm import packing
from themescope.llm.packing import pack, pack_documents


def test_sequences_hold_what_they_are_given():
    rng = np.random.default_rng(7)
    sizes = np.minimum(8192, rng.lognormal(6, 1.2, 5000).astype(int) + 1)
    bins, offsets, lengths = pack(sizes)
    used = np.bincount(bins, sizes)
    permitted = np.array(packing.LENGTHS)
    assert (lengths == permitted[np.searchsorted(permitted, used)]).all()
    for b in range(len(lengths)):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(sizes[own])[:-1].tolist()]
    assert sizes.sum() / lengths.sum() > 0.99


def test_small_cases():
    assert pack(np.zeros(0, int))[2].tolist() == []
    assert pack(np.array([8192, 1, 512]))[2].tolist() == [8192, 512, 512]
    assert pack(np.array([300, 700]), (512, 1024))[2].tolist() == [1024]


@pytest.mark.parametrize("group", [100_000, 10])
def test_documents_are_covered_once(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    sizes = [None, 0, 1, 512, 8192, 8193, 50_000, *range(1, 300, 7)]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(sizes)], "doc_id long, n_tokens int, offset string")
    got = pack_documents(rows).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.size))
        if r.size:
            by_sequence.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.size))
    for i, n in enumerate(sizes):
        end = 0
        for start, size in sorted(by_doc[i]):
            assert start == end
            end += size
        assert end == (n or 0)
    assert len({s for s, _ in by_sequence}) == len(by_sequence)
    for (_, length), pieces in by_sequence.items():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length
    assert {r.sequence_id for r in got if not r.size} == {None}


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, n_tokens int")).count() == 0
