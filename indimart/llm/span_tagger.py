"""A character-level bidirectional LSTM with CRF transitions, trained in numpy.

It reads windows of characters and tags each with a kind of span or none. Both
directions run side by side as one stack of matrices.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 96
PAD, LETTER, OTHER, DIGIT = 0, 128, 129, ord("0")
SYMBOLS = 130


def symbols(texts: Sequence[str]) -> np.ndarray:
    """A row of symbols per text of up to WINDOW characters; digits are alike, as are non-ASCII letters."""
    codes = np.array([list(x.ljust(WINDOW, "\0").encode("utf-32-le")) for x in texts], np.uint8)
    codes = codes.reshape(len(texts), -1).view("<u4").astype(np.int32)
    ascii_ = codes < 128
    codes[~ascii_] = np.where(codes[~ascii_] < 0x2000, LETTER, OTHER)
    codes[(codes >= DIGIT) & (codes < DIGIT + 10)] = DIGIT
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class SpanTagger:
    """Weights by name; tag 0 marks characters outside any span."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "input": normal(2, SYMBOLS, 4 * hidden, scale=0.3),
            "recurrent": normal(2, hidden, 4 * hidden, scale=hidden**-0.5),
            "output": normal(2, hidden, tags, scale=hidden**-0.5),
            "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }
        self.weights["input"][:, :, hidden : 2 * hidden] += 1.0  # remember at first

    def _states(self, codes: np.ndarray) -> dict[str, np.ndarray]:
        """Gates, cells and outputs by [time, direction, row]; the second direction reads backwards."""
        size, (rows, length) = self.hidden, codes.shape
        both = np.stack([codes.T, codes.T[::-1]], axis=1)
        gates = self.weights["input"][np.arange(2)[None, :, None], both]
        cells = np.zeros((length + 1, 2, rows, size), np.float32)
        outputs = np.zeros_like(cells)
        for t in range(length):
            gate = gates[t]
            gate += outputs[t] @ self.weights["recurrent"]
            gate[..., : 3 * size] = _sigmoid(gate[..., : 3 * size])
            gate[..., 3 * size :] = np.tanh(gate[..., 3 * size :])
            keep = gate[..., size : 2 * size] * cells[t]
            cells[t + 1] = keep + gate[..., :size] * gate[..., 3 * size :]
            outputs[t + 1] = gate[..., 2 * size : 3 * size] * np.tanh(cells[t + 1])
        return {"both": both, "gates": gates, "cells": cells, "outputs": outputs}

    def _emissions(self, outputs: np.ndarray) -> np.ndarray:
        ahead, back = self.weights["output"]
        return outputs[1:, 0] @ ahead + outputs[:0:-1, 1] @ back + self.weights["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each row."""
        emitted = self._emissions(self._states(codes)["outputs"])
        best, came = emitted[0], []
        for scores in emitted[1:]:
            moved = best[:, :, None] + self.weights["moves"]
            came.append(moved.argmax(axis=1))
            best = moved.max(axis=1) + scores
        tags = [best.argmax(axis=1)]
        for origin in reversed(came):
            tags.append(origin[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags per row, and its gradient by weight."""
        states = self._states(codes)
        emitted = self._emissions(states["outputs"])
        length, rows, kinds = emitted.shape
        moves, at = self.weights["moves"], np.arange(rows)
        ahead, behind = np.empty_like(emitted), np.zeros_like(emitted)
        ahead[0] = emitted[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + emitted[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (behind[t + 1] + emitted[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])
        pairs = ahead[:-1, :, :, None] + moves + (behind[1:] + emitted[1:])[:, :, None, :]
        grads = {"moves": np.exp(pairs - total[:, None, None]).sum(axis=(0, 1))}
        np.subtract.at(grads["moves"], (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        own = emitted[np.arange(length)[:, None], at, tags.T].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        slope[np.arange(length)[:, None], at, tags.T] -= 1
        grads["bias"] = slope.sum(axis=(0, 1))
        grads |= self._backward(states, np.stack([slope, slope[::-1]], axis=1))
        return float((total.sum() - own) / rows), {k: g / rows for k, g in grads.items()}

    def _backward(self, states: dict[str, np.ndarray], slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the network's weights from those of the emissions in each direction's order."""
        size, gates, cells, outputs = self.hidden, *(states[k] for k in ("gates", "cells", "outputs"))
        grads = {"output": np.einsum("tdrh,tdrk->dhk", outputs[1:], slope, optimize=True)}
        above = slope @ self.weights["output"].transpose(0, 2, 1)
        raw = np.empty_like(gates)
        output, cell = np.zeros_like(cells[0]), np.zeros_like(cells[0])
        for t in range(len(gates) - 1, -1, -1):
            enter, keep, leave, new = (gates[t][..., i * size : (i + 1) * size] for i in range(4))
            output = output + above[t]
            shown = np.tanh(cells[t + 1])
            cell = cell + output * leave * (1 - shown**2)
            raw[t, ..., :size] = cell * new * enter * (1 - enter)
            raw[t, ..., size : 2 * size] = cell * cells[t] * keep * (1 - keep)
            raw[t, ..., 2 * size : 3 * size] = output * shown * leave * (1 - leave)
            raw[t, ..., 3 * size :] = cell * enter * (1 - new**2)
            output = raw[t] @ self.weights["recurrent"].transpose(0, 2, 1)
            cell = cell * keep
        grads["recurrent"] = np.einsum("tdrh,tdrg->dhg", outputs[:-1], raw, optimize=True)
        grads["input"] = np.zeros_like(self.weights["input"])
        for d in range(2):
            used, place = np.unique(states["both"][:, d], return_inverse=True)
            order = np.argsort(place.ravel(), kind="stable")
            starts = np.searchsorted(place.ravel()[order], np.arange(len(used)))
            grads["input"][d, used] = np.add.reduceat(raw[:, d].reshape(-1, 4 * size)[order], starts)
        return grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 128, rate: float = 0.01) -> None:
        """Adam over batches drawn at random, with a rate that falls to zero."""
        rng = np.random.default_rng(1)
        means = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for done in range(1, steps + 1):
            chosen = rng.integers(0, len(codes), batch)
            _, grads = self.loss(codes[chosen], tags[chosen])
            size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for name, grad in grads.items():
                first, second = means[name]
                grad = grad * min(1.0, 5 / (size + 1e-9))
                first += 0.1 * (grad - first)
                second += 0.01 * (grad**2 - second)
                step = first / (1 - 0.9**done) / (np.sqrt(second / (1 - 0.99**done)) + 1e-8)
                self.weights[name] -= (rate * (1 - done / (steps + 1)) * step).astype(np.float32)
