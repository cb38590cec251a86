"""A hierarchical navigable small-world graph over some thousand vectors.

Each layer is one flat array of neighbour numbers, a row for each vector.  The
vectors are numbered so that those of a layer come first, which makes every
upper layer a prefix of the one below.  Insertion and search work on whole
blocks of vectors at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 2048
# Neighbours of a vector in the upper layers; the lowest layer has twice as many.
LINKS = 16


@dataclass
class Graph:
    vectors: np.ndarray
    layers: list[np.ndarray]     # the lowest layer, with all vectors, first

    @classmethod
    def of(cls, vectors: np.ndarray, layers: list[bytes]) -> Graph:
        """The graph from its vectors, in its order, and its stored layers."""
        flat = [np.frombuffer(layer, np.int32) for layer in layers]
        return cls(_even(vectors), [layer.reshape(-1, LINKS if k else 2 * LINKS) for k, layer in enumerate(flat)])

    def stored(self) -> list[bytes]:
        return [layer.astype(np.int32).tobytes() for layer in self.layers]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and inner products of about the ``width`` nearest vectors of
        each query, nearest first; -1 where there are fewer."""
        if queries.shape[1] < self.vectors.shape[1]:
            queries = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            entry = _walk(self.vectors, layer, queries, entry, 32)[0][:, :16]
        return _walk(self.vectors, self.layers[0], queries, entry, width)


def _walk(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer, a step for all queries at a time: look at
    the neighbours of the nearest vector not yet looked at, keep the nearest."""
    n = len(queries)
    every = np.arange(n)
    seen = np.zeros((n, len(layer) + 1), bool)      # the last column stands for no neighbour
    seen[:, -1] = True
    ids = np.full((n, width), -1, np.int64)
    near = np.full((n, width), -np.inf, np.float32)
    done = np.ones((n, width), bool)
    ids[:, :entry.shape[1]] = entry
    near[:, :entry.shape[1]] = np.where(entry < 0, -np.inf, np.einsum("qmd,qd->qm", vectors[entry], queries))
    done[:, :entry.shape[1]] = entry < 0
    seen[every[:, None], entry] = True
    while len(every):
        pick = np.where(done[every], -np.inf, near[every]).argmax(1)
        going = ~done[every, pick]
        every, pick = every[going], pick[going]
        if not len(every):
            break
        done[every, pick] = True
        found = layer[ids[every, pick]]
        new = ~seen[every[:, None], found]
        seen[every[:, None], found] = True
        products = np.einsum("qmd,qd->qm", vectors[found], queries[every])
        all_near = np.concatenate([near[every], np.where(new, products, -np.inf)], 1)
        keep = np.argpartition(-all_near, width - 1, 1)[:, :width]
        near[every] = np.take_along_axis(all_near, keep, 1)
        ids[every] = np.take_along_axis(np.concatenate([ids[every], np.where(new, found, -1)], 1), keep, 1)
        done[every] = np.take_along_axis(np.concatenate([done[every], ~new], 1), keep, 1)
    order = np.argsort(-near, 1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _spread(vectors: np.ndarray, owner: np.ndarray, ids: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates (nearest first), those that lie nearer to their
    owner than to a candidate already taken, then the nearest others."""
    between = np.einsum("qmd,qnd->qmn", vectors[ids], vectors[ids])
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        crowded = (taken & (between[:, k] > near[:, k:k + 1])).any(1)
        taken[:, k] = (ids[:, k] >= 0) & ~crowded & (taken.sum(1) < links)
    rank = np.where(taken, 0, 1) + np.where(ids < 0, 2, 0)
    order = np.argsort(rank, 1, kind="stable")[:, :links]
    return np.take_along_axis(ids, order, 1)


def _link(vectors: np.ndarray, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Add links from targets back to sources; full rows keep a spread choice."""
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    rows, first, count = np.unique(targets, return_index=True, return_counts=True)
    room = int(min(count.max(), layer.shape[1]))
    for k in range(0, len(rows), BLOCK):
        own, at, many = rows[k:k + BLOCK], first[k:k + BLOCK], count[k:k + BLOCK]
        place = np.minimum(at[:, None] + np.arange(room), len(sources) - 1)
        added = np.where(np.arange(room) < many[:, None], sources[place], -1)
        known = (added[:, :, None] == layer[own][:, None]).any(2)
        ids = np.concatenate([layer[own], np.where(known, -1, added)], 1)
        near = np.where(ids < 0, -np.inf, np.einsum("qmd,qd->qm", vectors[ids], vectors[own]))
        order = np.argsort(-near, 1, kind="stable")
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        layer[own] = _spread(vectors, own, ids, near, layer.shape[1])


def _even(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a further coordinate that gives all of them one length,
    so that the largest inner product with a query is also the nearest vector
    and a graph can be walked towards it."""
    lengths = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    return np.hstack([vectors, np.sqrt(lengths.max() - lengths)[:, None]]).astype(np.float32)


def build(vectors: np.ndarray, width: int = 64, seed: int = 0) -> tuple[np.ndarray, Graph]:
    """The graph of the vectors, and the order in which it numbers them."""
    n, links = len(vectors), LINKS
    order = np.random.default_rng(seed).permutation(n)
    vectors = _even(vectors[order])
    sizes = [n]
    while sizes[-1] > 2 * links:
        sizes.append(sizes[-1] // links)
    graph = Graph(vectors, [])
    upper: list[np.ndarray] = []
    for depth, size in reversed(list(enumerate(sizes))):
        layer = np.full((size, links * (2 if depth == 0 else 1)), -1, np.int64)
        stop = 0
        while stop < size:
            # Blocks double at first: early vectors lie far apart, and their
            # links are the long ways between groups of close vectors.
            start, stop = stop, min(stop + min(max(stop, links), BLOCK), size)
            block = np.arange(start, stop)
            own = vectors[block]
            near = own @ own.T
            np.fill_diagonal(near, -np.inf)
            some = min(links * 2, len(block))
            ids = np.argpartition(-near, some - 1, 1)[:, :some]
            near = np.take_along_axis(near, ids, 1)
            ids = np.where(np.isinf(near), -1, ids + start)
            if start:
                graph.layers = [layer[:start], *(upper if upper and len(upper[0]) <= start else [])]
                far_ids, far_near = graph.search(own, width)
                ids, near = np.hstack([ids, far_ids]), np.hstack([near, far_near])
            best = np.argsort(-near, 1, kind="stable")[:, :3 * links]
            ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            chosen = _spread(vectors, block, ids, near, links)
            layer[block, :chosen.shape[1]] = chosen
            valid = chosen >= 0
            if valid.any():
                _link(vectors, layer, np.repeat(block, chosen.shape[1])[valid.ravel()], chosen[valid])
        upper = [layer, *upper]
    graph.layers = upper
    return order, graph
