"""A bidirectional gated recurrent network that labels every byte of a word, in numpy."""

from __future__ import annotations

import numpy as np


#: Training steps that even a small sample gets.
LEAST_STEPS = 400


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteTagger:
    """Two gated recurrent layers, one per reading direction, under a softmax at every position.

    Weights: ``x0``/``x1`` a row per byte value, ``u0``/``u1`` recurrent weights (update, reset
    and candidate parts side by side), ``v`` output weights and ``b`` output bias.
    """

    def __init__(self, labels: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"v": scale(2 * hidden, labels), "b": np.zeros(labels, np.float32)}
        for way in "01":
            self.weights["x" + way] = 4 * scale(256, 3 * hidden)
            self.weights["u" + way] = scale(hidden, 3 * hidden)

    def _read(self, data: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States (position, word, unit) of one direction; ``keep`` collects what training needs."""
        n, h = self.hidden, np.zeros((len(data), self.hidden), np.float32)
        x, u = self.weights["x" + way], self.weights["u" + way]
        out = np.empty((data.shape[1], len(data), n), np.float32)
        for t in range(data.shape[1]) if way == "0" else reversed(range(data.shape[1])):
            own, past = x[data[:, t]], h @ u
            gates = _sigmoid(own[:, : 2 * n] + past[:, : 2 * n])
            z, r, m = gates[:, :n], gates[:, n:], past[:, 2 * n :]
            c = np.tanh(own[:, 2 * n :] + r * m)
            if keep is not None:
                keep.append((t, h, z, r, m, c))
            h = out[t] = h + z * (c - h)
        return out

    def label(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities (position, word, label) of equally long words, a row of bytes each, and the states."""
        states = np.concatenate([self._read(data, way, keep[int(way)] if keep else None) for way in "01"], axis=2)
        scores = states @ self.weights["v"] + self.weights["b"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions, and its gradient by backpropagation through time."""
        keep: tuple[list, list] = ([], [])
        p, states = self.label(data, keep)
        n, size = self.hidden, p.shape[0] * p.shape[1]
        rows = np.arange(len(data))
        loss = -float(np.log(p[:, rows, truth] + 1e-9).mean())
        d = p.copy()
        d[:, rows, truth] -= 1
        d /= size
        grad = {"v": states.reshape(size, -1).T @ d.reshape(size, -1), "b": d.sum(axis=(0, 1))}
        back = d @ self.weights["v"].T
        hot = np.eye(256, dtype=np.float32)
        for way in "01":
            u = self.weights["u" + way]
            gx, gu, dh = np.zeros((256, 3 * n), np.float32), np.zeros_like(u), 0
            for t, h, z, r, m, c in reversed(keep[int(way)]):
                dh = dh + back[t, :, int(way) * n : (int(way) + 1) * n]
                dc = dh * z * (1 - c * c)
                dz, dr = dh * (c - h) * z * (1 - z), dc * m * r * (1 - r)
                step = np.concatenate((dz, dr, dc * r), axis=1)
                gu += h.T @ step
                gx += hot[data[:, t]].T @ np.concatenate((dz, dr, dc), axis=1)
                dh = dh * (1 - z) + step @ u.T
            grad["x" + way], grad["u" + way] = gx, gu
        return loss, grad

    def train(self, words: list[bytes], truth: np.ndarray, epochs: int = 5, batch: int = 256, rate: float = 0.01,
              seed: int = 0) -> ByteTagger:
        """Fit by Adam on batches of equally long words, in an order fixed by ``seed``."""
        rng = np.random.default_rng(seed)
        lengths = np.array([len(w) for w in words])
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step, batches = 0, []
        for length in np.unique(lengths[lengths > 0]):
            at = rng.permutation(np.flatnonzero(lengths == length))
            batches += [at[i : i + batch] for i in range(0, len(at), batch)]
        epochs = max(epochs, -(-LEAST_STEPS // max(1, len(batches))))
        total = epochs * len(batches)
        for _ in range(epochs):
            for i in rng.permutation(len(batches)):
                at = batches[i]
                data = np.frombuffer(b"".join(words[k] for k in at), np.uint8).reshape(len(at), -1)
                _, grad = self.gradients(data, truth[at])
                step += 1
                pace = rate * (1 - step / (total + 1))
                for k, g in grad.items():
                    a, b = moments[k]
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    self.weights[k] -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-7)
        return self
