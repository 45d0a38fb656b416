"""A small bidirectional gated recurrent network over windows of words, in numpy.

A word enters as the mean of learned vectors: one for the whole word and one
for each run of three and of four letters in it, so words never seen in
training are judged by their parts. Vectors are looked up by hash. Two gated
recurrent layers read a window forwards and backwards, attention weighs their
states, and a logistic unit scores the weighted mean.
"""

from __future__ import annotations

import io
import zlib
from dataclasses import dataclass, field, fields

import numpy as np

WINDOW, STRIDE = 32, 24  # words of a window, and from one window's start to the next
VECTORS, WIDTH, STATE = 1 << 15, 16, 8
BLOCK = 2048  # windows scored at once
REMEMBERED_WORDS = 400_000


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and where each word's features start."""
    text = np.frombuffer(b"^" + b"^".join(words) + b"^", np.uint8).astype(np.uint32)
    whole = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    # words may hold the mark themselves, so their borders follow from their lengths
    marks = np.cumsum(np.r_[0, np.fromiter(map(len, words), np.int64, len(words)) + 1])
    word_of = np.searchsorted(marks, np.arange(len(text)), "right") - 1
    found, owner = [whole], [np.arange(len(words))]
    for n in (3, 4):
        h = np.full(max(0, len(text) - n + 1), n, np.uint32)
        for k in range(n):
            h = (h ^ text[k:k + len(h)]) * np.uint32(0x01000193)
        # a run may start at the mark before a word and end at the mark after it, not go on
        within = np.searchsorted(marks, np.arange(len(h)), "right")
        inside = np.arange(len(h)) + n - 1 <= marks[np.minimum(within, len(marks) - 1)]
        found.append((h ^ (h >> np.uint32(15)))[inside])
        owner.append(np.minimum(word_of[:len(h)], len(words) - 1)[inside])
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (found[order] % VECTORS).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


def windows(n_words: int) -> range:
    """Starts of overlapping windows that together cover all words; one for an empty text."""
    return range(0, max(1, n_words - (WINDOW - STRIDE)), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sums(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sums of rows by group; groups are numbered from 0 and none is empty."""
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    return np.add.reduceat(values[order], np.cumsum(sizes) - sizes)


@dataclass
class WindowNetwork:
    """Weights of the network. Layers 0 and 1 of ``inputs`` and ``gates`` read forwards and backwards."""

    vectors: np.ndarray  # VECTORS x WIDTH
    inputs: np.ndarray  # 2 x (WIDTH + 1) x 3 STATE: update, reset and candidate; the last row is the bias
    gates: np.ndarray  # 2 x STATE x 2 STATE
    candidate: np.ndarray  # 2 x STATE x STATE
    attention: np.ndarray  # 2 STATE
    output: np.ndarray  # 2 STATE + 1, the last is the bias
    _rows: dict[bytes, int] = field(default_factory=dict, repr=False)
    _table: np.ndarray | None = field(default=None, repr=False)  # of known words, 2 x words x 3 STATE

    @classmethod
    def new(cls, seed: int = 0) -> WindowNetwork:
        r = np.random.default_rng(seed)

        def made(*shape: int) -> np.ndarray:
            return (r.standard_normal(shape) * 0.3).astype(np.float32)

        return cls(made(VECTORS, WIDTH), made(2, WIDTH + 1, 3 * STATE), made(2, STATE, 2 * STATE),
                   made(2, STATE, STATE), made(2 * STATE), made(2 * STATE + 1))

    def saved(self) -> bytes:
        """The weights as bytes, for ``restored``."""
        out = io.BytesIO()
        np.savez(out, **{f.name: getattr(self, f.name) for f in fields(self) if f.init and not f.name.startswith("_")})
        return out.getvalue()

    @classmethod
    def restored(cls, saved: bytes) -> WindowNetwork:
        return cls(**np.load(io.BytesIO(saved)))

    def word_inputs(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean vector of each word (with a 1 for the bias), and its part of the gates' inputs."""
        sizes = np.diff(np.r_[starts, len(features)])[:, None]
        x = np.add.reduceat(self.vectors[features], starts) / np.sqrt(sizes)
        x = np.c_[x, np.ones(len(x))].astype(np.float32)
        return x, x @ self.inputs

    def run(self, table: np.ndarray, index: np.ndarray, keep: list | None = None) -> tuple:
        """Logits of windows. ``index``: their words' rows in ``table``, -1 after the text's end."""
        n, length = index.shape
        real = index >= 0
        h = np.zeros((2, n, STATE), np.float32)
        states = np.empty((length, n, 2 * STATE), np.float32)
        for t in range(length):
            back = length - 1 - t
            x = np.stack([table[0].take(index[:, t], 0), table[1].take(index[:, back], 0)])
            m = np.stack([real[:, t], real[:, back]])[:, :, None]
            zr = _sigmoid(x[:, :, :2 * STATE] + h @ self.gates)
            z, r = zr[:, :, :STATE] * m, zr[:, :, STATE:]
            c = np.tanh(x[:, :, 2 * STATE:] + (r * h) @ self.candidate)
            if keep is not None:
                keep.append((h, zr, m, c))
            h = h + z * (c - h)
            states[t, :, :STATE], states[back, :, STATE:] = h[0], h[1]
        a = np.where(real.T, states @ self.attention, -1e9)
        a = np.exp(a - a.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", a, states)
        return pooled @ self.output[:-1] + self.output[-1], states, a, pooled

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """For each text, given as its words, the highest probability among its windows."""
        new = list({w for words in texts for w in words if w not in self._rows})
        if self._table is None or len(self._rows) + len(new) > self._table.shape[1]:
            new = list({w for words in texts for w in words})
            self._rows, self._table = {}, np.zeros((2, max(REMEMBERED_WORDS, len(new)), 3 * STATE), np.float32)
        known = len(self._rows)
        if new:
            self._table[:, known:known + len(new)] = self.word_inputs(*word_features(new))[1]
            self._rows.update(zip(new, range(known, known + len(new))))
        index, first = cut([np.fromiter(map(self._rows.__getitem__, words), np.int32, len(words))
                            for words in texts])
        logits = np.concatenate([self.run(self._table, index[i:i + BLOCK])[0]
                                 for i in range(0, len(index), BLOCK)])
        return _sigmoid(np.maximum.reduceat(logits, first))


def cut(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of texts given as word numbers, -1 after a text's end; where each text's windows start."""
    counts = [len(windows(len(t))) for t in texts]
    first = np.cumsum([0, *counts[:-1]])
    index = np.full((sum(counts), WINDOW), -1, np.int32)
    for t, at, n in zip(texts, first, counts):
        padded = np.full((n - 1) * STRIDE + WINDOW, -1, np.int32)
        padded[:len(t)] = t
        index[at:at + n] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
    return index, first


class Trainer:
    """Fits a network to windows by gradient descent with a step size of its own for each weight."""

    def __init__(self, net: WindowNetwork, words: list[bytes], rate: float = 0.05):
        self.net, self.rate = net, rate
        self.features, starts = word_features(words)
        self.starts = np.r_[starts, len(self.features)]
        self.squares = {k: np.full_like(v, 0.01) for k, v in self._weights().items()}

    def start_from_counts(self, texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Put each feature's log odds of standing in a text of label 1 into its vector's first place.

        Texts are given as word numbers. Returns the mean log odds of every word.
        """
        counts = np.full((2, VECTORS), 0.5)
        for t, label in zip(texts, labels):
            parts = [self.features[self.starts[w]:self.starts[w + 1]] for w in np.unique(t)]
            if parts:
                counts[int(label), np.unique(np.concatenate(parts))] += 1
        odds = np.log(counts[1] / (labels == 1).sum()) - np.log(counts[0] / (labels == 0).sum())
        seen = counts.sum(axis=0)
        odds *= seen / (seen + 5)  # rare features say little
        self.net.vectors[:, 0] = odds
        sizes = np.diff(self.starts)
        return np.add.reduceat(odds[self.features], self.starts[:-1]) / sizes

    def _weights(self) -> dict[str, np.ndarray]:
        return {k: getattr(self.net, k) for k in ("vectors", "inputs", "gates", "candidate", "attention", "output")}

    def _words(self, index: np.ndarray) -> tuple:
        """The distinct words of windows: their features and where each word's start; the windows' new index."""
        used, local = np.unique(index, return_inverse=True)
        local = local.reshape(index.shape) - int(used[0] == -1)
        used = used[used >= 0]
        sizes = self.starts[used + 1] - self.starts[used]
        starts = np.cumsum(sizes) - sizes
        features = self.features[np.arange(sizes.sum()) + np.repeat(self.starts[used] - starts, sizes)]
        return features, starts, sizes, np.where(index >= 0, local, -1)

    def logits(self, index: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(index), BLOCK):
            features, starts, _, local = self._words(index[i:i + BLOCK])
            out.append(self.net.run(self.net.word_inputs(features, starts)[1], local)[0])
        return np.concatenate(out)

    def step(self, index: np.ndarray, labels: np.ndarray) -> None:
        """One step on a batch of windows, none of them empty."""
        net = self.net
        features, starts, sizes, local = self._words(index)
        x, table = net.word_inputs(features, starts)
        kept: list = []
        logits, states, a, pooled = net.run(table, local, kept)
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grad = {"output": np.r_[pooled.T @ d_logit, d_logit.sum()]}
        d_pooled = d_logit[:, None] * net.output[:-1]
        d_a = np.einsum("tnk,nk->tn", states, d_pooled)
        d_e = a * (d_a - (a * d_a).sum(axis=0))
        grad["attention"] = np.einsum("tn,tnk->k", d_e, states)
        d_states = a[:, :, None] * d_pooled + d_e[:, :, None] * net.attention
        d_inputs = np.empty((2, *local.shape, 3 * STATE), np.float32)
        grad["gates"], grad["candidate"] = np.zeros_like(net.gates), np.zeros_like(net.candidate)
        dh, length = np.zeros_like(kept[0][0]), len(kept)
        for t in reversed(range(length)):
            back = length - 1 - t
            h, zr, m, c = kept[t]
            r = zr[:, :, STATE:]
            dh = dh + np.stack([d_states[t, :, :STATE], d_states[back, :, STATE:]])
            z = zr[:, :, :STATE] * m
            d_c = dh * z * (1 - c * c)
            d_rh = d_c @ net.candidate.transpose(0, 2, 1)
            d_zr = np.concatenate([dh * (c - h) * m, d_rh * h], axis=2) * zr * (1 - zr)
            grad["candidate"] += (r * h).transpose(0, 2, 1) @ d_c
            grad["gates"] += h.transpose(0, 2, 1) @ d_zr
            dh = dh * (1 - z) + d_rh * r + d_zr @ net.gates.transpose(0, 2, 1)
            d_x = np.concatenate([d_zr, d_c], axis=2)
            d_inputs[0, :, t], d_inputs[1, :, back] = d_x
        real = local >= 0
        d_table = np.stack([_sums(d[real], local[real]) for d in d_inputs])
        grad["inputs"] = x.T @ d_table
        d_words = (d_table @ net.inputs[:, :-1].transpose(0, 2, 1)).sum(axis=0) / np.sqrt(sizes)[:, None]
        touched, place = np.unique(features, return_inverse=True)
        d_vectors = _sums(np.repeat(d_words, sizes, axis=0), place)
        for name, g in grad.items():
            self._move(getattr(net, name), self.squares[name], g, ...)
        self._move(net.vectors, self.squares["vectors"], d_vectors, touched)

    def _move(self, weights: np.ndarray, squares: np.ndarray, grad: np.ndarray, at) -> None:
        squares[at] += grad * grad
        weights[at] -= self.rate * grad / np.sqrt(squares[at])
