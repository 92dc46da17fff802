"""k-nearest-neighbour theme classifier over labelled exemplar vectors."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Query rows compared at once; bounds the distance matrix one task holds to
# CHUNK x exemplars.
CHUNK = 1024

# Exemplars measured exactly besides the k that rank first.
SPARE = 8


@dataclass
class KnnModel:
    """Uniform k-NN vote with Euclidean distance in double precision.

    Exemplars are held sorted by id, so a stable sort breaks equal distances
    toward the lower exemplar id; a tied vote goes to the smallest class id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    classes: np.ndarray
    k: int = 5

    @classmethod
    def from_rows(cls, ids, vectors, classes, k: int = 5) -> "KnnModel":
        ids = np.asarray(ids, dtype=np.int64)
        order = np.argsort(ids, kind="stable")
        vecs = np.asarray([np.asarray(v, dtype=np.float64) for v in vectors])[order]
        return cls(ids[order], vecs, np.asarray(classes, dtype=np.int64)[order], k)

    def nearest(self, x: np.ndarray) -> "Neighbours":
        """The ``k`` nearest exemplars of each row of ``x``.

        A matrix product ranks exemplars by squared distance. Those that rank first are
        then measured exactly (difference, square, sum, root), so ties are decided on
        exact distances and exemplar ids, never on rounding noise. Where more exemplars
        tie with the last than were measured, all of them are.
        """
        x = np.asarray(x, dtype=np.float64)
        k = min(self.k, len(self.ids))
        measured = min(k + SPARE, len(self.ids))
        e2 = np.einsum("ij,ij->i", self.vectors, self.vectors)
        parts = [Neighbours.none(0, k)]
        for lo in range(0, len(x), CHUNK):
            block = x[lo : lo + CHUNK]
            x2 = np.einsum("ij,ij->i", block, block)
            approx = x2[:, None] + e2[None, :] - 2.0 * (block @ self.vectors.T)
            near = np.argpartition(approx, measured - 1, axis=1)[:, :measured]
            found = self._measure(block, near, k)
            kth = np.partition(approx, k - 1, axis=1)[:, k - 1]
            limit = kth + 1e-9 * (1.0 + np.abs(kth) + x2)
            for r in np.flatnonzero((approx <= limit[:, None]).sum(axis=1) > measured):
                tied = self._measure(block[r : r + 1], np.flatnonzero(approx[r] <= limit[r])[None, :], k)
                for column, value in zip(found, tied, strict=True):
                    column[r] = value[0]
            parts.append(found)
        return Neighbours(*(np.concatenate(c) for c in zip(*parts, strict=True)))

    def _measure(self, x: np.ndarray, candidates: np.ndarray, k: int) -> "Neighbours":
        diff = self.vectors[candidates] - x[:, None, :]
        dist = np.sqrt(np.einsum("rij,rij->ri", diff, diff))
        return Neighbours(dist, self.ids[candidates], self.classes[candidates]).first(k)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Class ids for the rows of ``x``."""
        return self.nearest(x).vote()


class Neighbours(NamedTuple):
    """Exemplars near each of some vectors: one row a vector, in no set order."""

    distances: np.ndarray
    ids: np.ndarray
    classes: np.ndarray

    @classmethod
    def none(cls, rows: int, k: int) -> "Neighbours":
        return cls(np.full((rows, k), np.inf), np.zeros((rows, k), np.int64), np.zeros((rows, k), np.int64))

    def first(self, k: int) -> "Neighbours":
        """The ``k`` nearest of them; of equal distances, those with the lower ids."""
        order = np.lexsort((self.ids, self.distances), axis=1)[:, :k]
        return Neighbours(*(np.take_along_axis(c, order, axis=1) for c in self))

    def merged(self, others: "Neighbours", k: int) -> "Neighbours":
        return Neighbours(*(np.concatenate(c, axis=1) for c in zip(self, others, strict=True))).first(k)

    def vote(self) -> np.ndarray:
        """The most frequent class of each row, the smallest of equally frequent ones."""
        votes = (self.classes[:, :, None] == self.classes[:, None, :]).sum(axis=2)
        return np.where(votes == votes.max(axis=1, keepdims=True), self.classes, np.iinfo(np.int64).max).min(axis=1)
