"""Hierarchical navigable small-world graph over unit vectors, in numpy.

Many queries walk the graph in step: each round takes every query's best
unvisited candidate and scores its neighbours with one product.
"""

from __future__ import annotations

import numpy as np


class SmallWorld:
    def __init__(self, vectors: np.ndarray, links: int = 12, width: int = 32, seed: int = 1):
        self.vectors = vectors.astype(np.float32)
        self.links = links
        count = len(vectors)
        level = np.random.default_rng(seed).geometric(1 - 1 / links, count) - 1
        order = np.arange(count)
        # Layer 0 holds all vectors, each higher one a random part of the layer below.
        self.layers = [np.full((count, 2 * links), -1, np.int32) for _ in range(level.max(initial=0) + 1)]
        self.entry = int(np.argmax(level)) if count else -1
        rest = order[order != self.entry]
        start = 0
        while start < len(rest):
            part = rest[start:start + min(max(start, 1), 256)]
            start += len(part)
            found = np.full((len(part), 1), self.entry)
            for depth in range(len(self.layers) - 1, -1, -1):
                ids, scores = self._walk(self.vectors[part], found[:, :1], depth, width)
                found = ids
                new = np.flatnonzero(level[part] >= depth)
                if len(new):
                    self._connect(part[new], ids[new], scores[new], depth)

    @classmethod
    def restored(cls, state: dict) -> SmallWorld:
        """The graph whose ``vars`` are ``state``."""
        graph = cls.__new__(cls)
        vars(graph).update(state)
        return graph

    def _walk(self, queries: np.ndarray, entry: np.ndarray, depth: int, width: int
              ) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best found vectors of each query, best first (-1: none)."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), width), -1)
        scores = np.full((len(queries), width), -np.inf, np.float32)
        open_ = np.zeros((len(queries), width), bool)
        ids[:, 0] = entry[:, 0]
        scores[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[ids[:, 0]])
        open_[:, 0] = True
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[rows, ids[:, 0]] = True
        active = rows
        while len(active):
            best = np.where(open_[active], scores[active], -np.inf).argmax(1)
            open_[active, best] = False
            near = self.layers[depth][ids[active, best]]
            fresh = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(near >= 0, near, ids[active, best][:, None])] = True
            value = np.einsum("qd,qnd->qn", queries[active], self.vectors[near])
            value = np.where(fresh, value, -np.inf)
            all_scores = np.concatenate([scores[active], value], 1)
            keep = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
            take = lambda a, b: np.take_along_axis(np.concatenate([a, b], 1), keep, 1)
            ids[active] = take(ids[active], near)
            open_[active] = take(open_[active], fresh)
            scores[active] = np.take_along_axis(all_scores, keep, 1)
            active = active[open_[active].any(1)]
        return np.where(np.isfinite(scores), ids, -1), scores

    def _spread(self, node: int, others: np.ndarray, most: int) -> np.ndarray:
        """Neighbours in different directions: each closer to the node than to one taken."""
        score = self.vectors[others] @ self.vectors[node]
        others = others[np.argsort(-score, kind="stable")]
        score = np.sort(score)[::-1]
        between = self.vectors[others] @ self.vectors[others].T
        taken: list[int] = []
        for i in range(len(others)):
            if len(taken) < most and (not taken or between[i, taken].max() < score[i]):
                taken.append(i)
        spare = [i for i in range(len(others)) if i not in set(taken)][:max(most // 2 - len(taken), 0)]
        return others[taken + spare]

    def _connect(self, nodes, ids, scores, depth) -> None:
        layer, most = self.layers[depth], self.links * (2 if depth == 0 else 1)
        inner = self.vectors[nodes] @ self.vectors[nodes].T
        for i, node in enumerate(nodes):
            # Those inserted together do not see each other in the graph yet.
            beside = nodes[:i][np.argsort(-inner[i, :i])[:8]]
            others = np.concatenate([ids[i][ids[i] >= 0], beside])
            chosen = self._spread(node, np.unique(others[others != node]), self.links)
            layer[node, :len(chosen)] = chosen
            for other in chosen:
                own = layer[other]
                free = np.flatnonzero(own[:most] < 0)
                if len(free):
                    own[free[0]] = node
                else:
                    kept = self._spread(other, np.append(own[:most], node), most)
                    own[:] = -1
                    own[:len(kept)] = kept

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        queries = queries.astype(np.float32)
        found = np.full((len(queries), 1), self.entry)
        for depth in range(len(self.layers) - 1, 0, -1):
            found, _ = self._walk(queries, found[:, :1], depth, 4)
        return self._walk(queries, found[:, :1], 0, width)

    def within(self, queries: np.ndarray, least: float, width: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) index pairs that score at least ``least``.

        A query whose whole beam is that close is in a dense group, which a walk
        would only leave slowly; it is compared with all vectors instead.
        """
        ids, scores = self.search(queries, width)
        full = np.flatnonzero(scores[:, -1] >= least)
        scores[full] = -np.inf
        row, column = np.nonzero(scores >= least)
        exact, vector = np.nonzero(queries[full].astype(np.float32) @ self.vectors.T >= least)
        return np.append(row, full[exact]), np.append(ids[row, column], vector)

    def audited_width(self, least: float, width: int = 32, sample: int = 512,
                      recall: float = 0.97) -> int:
        """The beam that finds enough of the pairs of a sample that score ``least``."""
        picked = np.linspace(0, len(self.vectors) - 1, min(sample, len(self.vectors))).astype(int)
        asked = self.vectors[picked]
        wanted = np.count_nonzero(asked @ self.vectors.T >= least)
        while width < len(self.vectors) and len(self.within(asked, least, width)[0]) < recall * wanted:
            width *= 2
        return width
