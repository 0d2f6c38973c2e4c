"""A small classifier that learned a balanced partition of vectors' neighbour graph.

Nearest neighbours of sampled vectors form a graph. It is cut in halves again and again, each
time with few edges between equal halves, and a small network learns which parts a vector's
neighbours lie in. It then files new vectors and tells queries where to look.
"""

from __future__ import annotations

import numpy as np

#: Edges of a sampled vector in the graph.
NEIGHBOURS = 10
HIDDEN, EPOCHS, BATCH = 64, 24, 128


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """For each unit vector, its ``k`` nearest others by cosine, nearest first."""
    out = []
    for a in range(0, len(x), 512):
        scores = x[a : a + 512] @ x.T
        scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
        near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        out.append(np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1, kind="stable"), 1))
    return np.concatenate(out)


def _halve(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Cut a graph of edges (a, b) into equal halves with few edges between them."""
    pull = lambda v: np.bincount(a, v[b], n) + np.bincount(b, v[a], n)
    degree = np.maximum(pull(np.ones(n)), 1)
    v = np.random.default_rng(n).standard_normal(n)
    for _ in range(60):  # power iteration towards the slowest wave over the graph
        v -= (v * degree).sum() / degree.sum()
        v = (v + pull(v) / degree) / 2
        v /= np.abs(v).max() or 1.0
    half = np.zeros(n, dtype=bool)
    half[np.argsort(v, kind="stable")[n // 2 :]] = True
    for _ in range(20):  # swap pairs that have more neighbours on the other side
        across = np.where(half, -1, 1) * pull(np.where(half, 1.0, -1.0))
        up, down = (np.flatnonzero(side)[np.argsort(-across[side], kind="stable")] for side in (~half, half))
        pairs = min(len(up), len(down))
        gains = int(np.sum(across[up[:pairs]] + across[down[:pairs]] > 2))
        swap = np.concatenate((up[: -(-gains // 4)], down[: -(-gains // 4)])) if gains else []
        trial = half.copy()
        trial[swap] ^= True
        if (trial[a] != trial[b]).sum() >= (half[a] != half[b]).sum():
            break
        half = trial
    return half


def balanced_parts(graph: np.ndarray, levels: int) -> np.ndarray:
    """Deal the graph's nodes to ``2**levels`` parts whose sizes differ by one at most a level."""
    n = len(graph)
    a, b = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    part = np.zeros(n, dtype=np.int64)
    for _ in range(levels):
        inside = part[a] == part[b]
        a, b, new = a[inside], b[inside], part * 2
        for p in np.unique(part):
            members = np.flatnonzero(part == p)
            edges = part[a] == p
            new[members] += _halve(np.searchsorted(members, a[edges]), np.searchsorted(members, b[edges]), len(members))
        part = new
    return part


class PartitionRouter:
    """Ranks the parts of a partition by how likely they hold a vector's neighbours."""

    def __init__(self, sample: np.ndarray, levels: int, wanted: float = 0.95) -> None:
        """Learn from sampled vectors; ``probes`` parts hold the share ``wanted`` of the neighbours of a held-out tenth."""
        self.parts, self.probes = 2**levels, 1
        if self.parts == 1:
            return
        x = unit(sample)
        graph = neighbour_graph(x, min(NEIGHBOURS, len(x) - 1))
        part = balanced_parts(graph, levels)
        near = np.zeros((len(x), self.parts))
        for column in (np.arange(len(x)), *graph.T):
            near[np.arange(len(x)), part[column]] += 1 / (graph.shape[1] + 1)
        tests = np.arange(len(x)) % 10 == 0
        self._train(x[~tests], near[~tests])
        filed = self.rank(x)[:, 0]
        order = self.rank(x[tests])
        places = np.argmax(order[:, None, :] == filed[graph[tests][:, :5]][:, :, None], axis=2)
        self.probes = int(np.quantile(places, wanted, method="higher")) + 1

    def _train(self, x: np.ndarray, target: np.ndarray) -> None:
        rng = np.random.default_rng(0)
        shapes = ((x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, self.parts), (self.parts,))
        self.weights = [rng.standard_normal(s) * (2 / s[0]) ** 0.5 if len(s) > 1 else np.zeros(s) for s in shapes]
        self.weights[0] *= x.shape[1] ** 0.5  # entries of unit vectors are that much smaller
        mean, square, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(x))
            for a in range(0, len(x), BATCH):
                v, want = x[order[a : a + BATCH]], target[order[a : a + BATCH]]
                inner = np.maximum(v @ self.weights[0] + self.weights[1], 0)
                out = inner @ self.weights[2] + self.weights[3]
                out = np.exp(out - out.max(1, keepdims=True))
                error = (out / out.sum(1, keepdims=True) - want) / len(v)
                back = (error @ self.weights[2].T) * (inner > 0)
                step += 1
                for i, g in enumerate((v.T @ back, back.sum(0), inner.T @ error, error.sum(0))):  # Adam
                    mean[i] += 0.1 * (g - mean[i])
                    square[i] += 0.001 * (g * g - square[i])
                    self.weights[i] -= 0.003 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)

    def rank(self, x: np.ndarray) -> np.ndarray:
        """For each vector all parts, the most probable first."""
        if self.parts == 1:
            return np.zeros((len(x), 1), dtype=np.int64)
        inner = np.maximum(unit(x) @ self.weights[0] + self.weights[1], 0)
        return np.argsort(-(inner @ self.weights[2] + self.weights[3]), axis=1, kind="stable")
