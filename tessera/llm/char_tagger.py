"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

SPECIAL = "@.+-_()[]{} ,:;=\"'/\\#%&*$!?|<>~^\n\t"
DIGIT, LOWER, UPPER, LETTER, OTHER, PAD = range(len(SPECIAL), len(SPECIAL) + 6)
SYMBOLS = PAD + 1
_ASCII = np.full(128, OTHER)
_ASCII[[ord(c) for c in SPECIAL]] = np.arange(len(SPECIAL))
_ASCII[48:58], _ASCII[97:123], _ASCII[65:91] = DIGIT, LOWER, UPPER


def encode(text: str) -> np.ndarray:
    """Symbol of every code point; all letters beyond ASCII share one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _ASCII[np.minimum(points, 127)], LETTER).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(x, wx, wh, b):
    """Hidden states over time, and what the backward pass needs."""
    size = wh.shape[0]
    h = c = np.zeros((x.shape[1], size))
    kept = []
    for symbols in x:
        z = wx[symbols] + h @ wh + b
        gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
        i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
        before, c = (h, c), f * c + i * new
        out = np.tanh(c)
        h = o * out
        kept.append((*before, i, f, o, new, out, h))
    return np.stack([k[-1] for k in kept]), kept


def _lstm_back(x, wx, wh, kept, grad):
    dwx, dwh, db = np.zeros_like(wx), np.zeros_like(wh), np.zeros(wh.shape[1])
    dh = dc = np.zeros_like(grad[0])
    one_hot = np.eye(SYMBOLS)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, new, out, _ = kept[t]
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - out * out)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f),
                             dh * out * o * (1 - o), dc * i * (1 - new * new)], 1)
        dwx += one_hot[x[t]].T @ dz
        dwh += h.T @ dz
        db += dz.sum(0)
        dh, dc = dz @ wh.T, dc * f
    return dwx, dwh, db


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class CharTagger:
    """Tags windows of equal length; ``windows`` and ``tags`` are (n, length)."""

    def __init__(self, windows: np.ndarray, tags: np.ndarray, kinds: int, hidden: int = 16,
                 steps: int = 250, batch: int = 96, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = []
        for _ in range(2):
            self.weights += [rng.normal(0, 0.3, (SYMBOLS, 4 * hidden)),
                             rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden)),
                             np.repeat([0.0, 1.0, 0.0, 0.0], hidden)]
        self.weights += [rng.normal(0, 0.2, (2 * hidden, kinds)), np.zeros(kinds),
                         np.zeros((kinds, kinds))]
        slope = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            pick = rng.integers(len(windows), size=batch)
            rate = 0.02 * min(1.0, 2 - 2 * step / (steps + 1))
            for w, g, m, v in zip(self.weights, self._gradients(windows[pick].T, tags[pick].T),
                                  slope, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def _emissions(self, x):
        ahead, kept_a = _lstm(x, *self.weights[:3])
        back, kept_b = _lstm(x[::-1], *self.weights[3:6])
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ self.weights[6] + self.weights[7], states, kept_a, kept_b

    def _gradients(self, x, y):
        emit, states, kept_a, kept_b = self._emissions(x)
        move = self.weights[8]
        alpha, beta = [emit[0]], [np.zeros_like(emit[0])]
        for e in emit[1:]:
            alpha.append(e + _log_sum(alpha[-1][:, :, None] + move, 1))
        for e in emit[:0:-1]:
            beta.append(_log_sum(move + (e + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha), np.stack(beta[::-1])
        total = _log_sum(alpha[-1], 1)[:, None]
        gold = np.eye(emit.shape[2])[y]
        grad = (np.exp(alpha + beta - total) - gold) / x.shape[1]
        both = np.exp(alpha[:-1, :, :, None] + move + (emit[1:] + beta[1:])[:, :, None, :]
                      - total[None, :, :, None]).sum((0, 1))
        both = (both - np.einsum("tbi,tbj->ij", gold[:-1], gold[1:])) / x.shape[1]
        inner = grad @ self.weights[6].T
        half = inner.shape[2] // 2
        return [*_lstm_back(x, *self.weights[:2], kept_a, inner[:, :, :half]),
                *_lstm_back(x[::-1], *self.weights[3:5], kept_b, inner[::-1, :, half:]),
                np.einsum("tbh,tbk->hk", states, grad), grad.sum((0, 1)), both]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        emit = self._emissions(windows.T)[0]
        score, came = emit[0], []
        for e in emit[1:]:
            ways = score[:, :, None] + self.weights[8]
            came.append(ways.argmax(1))
            score = ways.max(1) + e
        tag = score.argmax(1)
        tags = [tag]
        for back in reversed(came):
            tag = back[np.arange(len(tag)), tag]
            tags.append(tag)
        return np.stack(tags[::-1], 1)
