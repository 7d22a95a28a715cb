"""A linear-chain conditional random field with two labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_add(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(a - top).sum(axis=axis))


@dataclass
class ChainModel:
    names: dict[str, int]  # feature -> column
    weights: np.ndarray  # features x 2
    moves: np.ndarray  # from label, to label

    def emissions(self, blocks: list[set[str]]) -> np.ndarray:
        rows = [[self.names[f] for f in block if f in self.names] for block in blocks]
        return np.array([self.weights[r].sum(axis=0) for r in rows]).reshape(-1, 2)

    def decode(self, blocks: list[set[str]]) -> list[int]:
        """The likeliest sequence of labels (Viterbi)."""
        if not blocks:
            return []
        emitted = self.emissions(blocks)
        best, back = emitted[0], []
        for scores in emitted[1:]:
            reached = best[:, None] + self.moves
            back.append(reached.argmax(axis=0))
            best = reached.max(axis=0) + scores
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def fit_chain(pages: list[tuple[list[set[str]], list[int]]], steps: int = 150, penalty: float = 1e-3) -> ChainModel:
    """Maximise the likelihood of the labels of whole pages (forward-backward, Adam).

    Pages are padded to one length; padding adds nothing to the likelihood.
    """
    names = {f: k for k, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b}))}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(pages), longest), dtype=int)
    real = np.zeros((len(pages), longest), dtype=bool)
    for page, (blocks, labels) in enumerate(pages):
        for at, (block, label) in enumerate(zip(blocks, labels)):
            x[page, at, [names[f] for f in block]] = 1
            y[page, at], real[page, at] = label, True
    truth = np.eye(2)[y] * real[..., None]
    pairs = (truth[:, :-1, :, None] * truth[:, 1:, None, :]).sum(axis=(0, 1))
    flat = x.reshape(-1, len(names))
    values = np.zeros(2 * len(names) + 4)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, moves = values[:-4].reshape(-1, 2), values[-4:].reshape(2, 2)
        emitted = (flat @ weights.astype(np.float32)).reshape(*real.shape, 2).astype(float)
        ahead, behind = np.zeros_like(emitted), np.zeros_like(emitted)
        ahead[:, 0] = emitted[:, 0]
        for t in range(1, longest):
            new = _log_add(ahead[:, t - 1, :, None] + moves, 1) + emitted[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = _log_add(moves + (behind[:, t + 1] + emitted[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = _log_add(ahead[:, -1], 1)
        likely = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + moves + (emitted + behind)[:, 1:, None, :]
                      - total[:, None, None, None]) * real[:, 1:, None, None]
        slope = np.concatenate([(flat.T @ (truth - likely).reshape(-1, 2).astype(np.float32)).ravel(),
                                (pairs - both.sum(axis=(0, 1))).ravel()]) / len(pages) - penalty * values
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        values = values + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return ChainModel(names, values[:-4].reshape(-1, 2), values[-4:].reshape(2, 2))
