"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once.

Groups of like vectors may have links among themselves only, and a walk through the upper
layers can miss them. So every node is one link away from a hub, and a search also starts
from the nearest of all hubs.
"""

from __future__ import annotations

import io

import numpy as np

#: Links of a node: in the upper layers, and twice as many at the bottom.
LINKS = 12
#: Nearest nodes that links are chosen from.
CHOICE = 48
#: Each layer holds about this share of the one below.
SHARE = 16
#: Nearest hubs that a search starts from.
STARTS = 3


def _choose(vectors: np.ndarray, near: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
    """Per node the nearest ones that are closer to it than to any chosen before, then the nearest others; -1 fills up."""
    between = np.einsum("nid,njd->nij", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        rival = np.where(chosen, between[:, i], -2).max(1)
        chosen[:, i] = (sims[:, i] > rival) & (chosen.sum(1) < most)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1)


def _layer(vectors: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Links of ``nodes`` among themselves, both ways; the column count bounds them."""
    own, count = vectors[nodes], len(nodes)
    choice = min(CHOICE, count - 1)
    links = np.full((len(vectors), 2 * most), -1, np.int32)
    if not choice:
        return links
    for low in range(0, count, 256):
        rows = np.arange(low, min(low + 256, count))
        sims = own[rows] @ own.T
        sims[np.arange(len(rows)), rows] = -3
        near = np.argpartition(-sims, choice - 1, 1)[:, :choice]
        found = np.take_along_axis(sims, near, 1)
        order = np.argsort(-found, 1, kind="stable")
        near, found = np.take_along_axis(near, order, 1), np.take_along_axis(found, order, 1)
        chosen = _choose(own, near, found, most)
        links[nodes[rows], : chosen.shape[1]] = nodes[chosen]
    source = np.repeat(nodes, most)
    target = links[nodes, :most].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.random.default_rng(1).permutation(len(source))  # links back: any of them, up to the room there is
    order = order[np.argsort(target[order], kind="stable")]
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < most
    links[target[fits], most + rank[fits]] = source[fits]
    return links


def _hubs(links: np.ndarray) -> np.ndarray:
    """Nodes that together have links to all others."""
    reached, hub, rng = np.zeros(len(links) + 1, bool), np.zeros(len(links), bool), np.random.default_rng(2)
    while len(left := np.flatnonzero(~reached[:-1])):
        new = rng.permutation(left)[: -(-len(left) // SHARE)]
        hub[new] = reached[new] = True
        reached[links[new]] = True  # the last place stands for no node
    return np.flatnonzero(hub)


class SmallWorld:
    """``vectors`` (float32, unit length), the links of each layer, the bottom one first, the node to start from, and the hubs."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], top: int, hubs: np.ndarray):
        self.vectors, self.layers, self.top, self.hubs = vectors, layers, top, hubs

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        order, layers, count = np.random.default_rng(0).permutation(len(vectors)), [], len(vectors)
        while not layers or count > 1:
            layers.append(_layer(vectors, np.sort(order[:count]), LINKS * (1 if layers else 2)))
            count //= SHARE
        return cls(vectors, layers, int(order[0]), _hubs(layers[0]))

    def to_bytes(self, **more: np.ndarray) -> bytes:
        """The graph and further arrays that belong to its nodes."""
        out = io.BytesIO()
        np.savez(out, *self.layers, vectors=self.vectors, top=np.array(self.top), hubs=self.hubs, **more)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[SmallWorld, dict[str, np.ndarray]]:
        with np.load(io.BytesIO(data)) as file:
            parts = {x: file[x] for x in file.files}
        layers = [parts.pop(f"arr_{i}") for i in range(sum(x.startswith("arr_") for x in parts))]
        return cls(parts.pop("vectors"), layers, int(parts.pop("top")), parts.pop("hubs")), parts

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        at = np.full(len(queries), self.top)
        best = np.einsum("qd,qd->q", queries, self.vectors[at])
        for links in self.layers[:0:-1]:
            while True:
                near = links[at]
                sims = np.where(near >= 0, np.einsum("qd,qnd->qn", queries, self.vectors[near]), -2)
                step = sims.argmax(1)
                found = sims[np.arange(len(at)), step]
                better = found > best
                if not better.any():
                    break
                at, best = np.where(better, near[np.arange(len(at)), step], at), np.maximum(best, found)
        return at

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query the nodes in its final beam (-1: none) and their cosines, nearest first."""
        count, links = len(queries), self.layers[0]
        beam = min(beam, len(self.vectors))
        rows, step = np.arange(count)[:, None], max(4, beam // 12)
        most = min(STARTS, len(self.hubs))
        hubs = self.hubs[np.argpartition(queries @ -self.vectors[self.hubs].T, most - 1, 1)[:, :most]]
        nodes = np.append(self._descend(queries)[:, None], hubs, 1)
        nodes[:, 1:][nodes[:, 1:] == nodes[:, :1]] = -1
        sims = np.where(nodes >= 0, np.einsum("qd,qnd->qn", queries, self.vectors[nodes]), np.float32(-2))
        waiting = nodes >= 0
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column stands for no node
        seen[rows, nodes] = True
        seen[:, -1] = True
        while waiting.any():
            first = np.argsort(~waiting, 1, kind="stable")[:, :step]  # the nearest that wait
            go = np.take_along_axis(waiting, first, 1)
            waiting[rows, first] = False
            near = np.where(go[:, :, None], links[np.take_along_axis(nodes, first, 1)], -1).reshape(count, -1)
            near = np.sort(near, 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            q, place = np.nonzero(near >= 0)
            found = np.full(near.shape, -2, np.float32)
            found[q, place] = np.einsum("nd,nd->n", queries[q], self.vectors[near[q, place]])
            nodes, sims = np.concatenate([nodes, near], 1), np.concatenate([sims, found], 1)
            waiting = np.concatenate([waiting, near >= 0], 1)
            order = np.argsort(-sims, 1, kind="stable")[:, :beam]
            nodes, sims, waiting = (np.take_along_axis(x, order, 1) for x in (nodes, sims, waiting))
        return nodes, sims
