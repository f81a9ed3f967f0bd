"""A character tagger: LSTM layers in both directions under a chain of tags (CRF), trained and run in numpy.

Each kind of span has a tag for its first character and one for the others, so
that the best chain of tags is always a list of well-formed spans. Texts are
cut into overlapping windows; what the windows of one text find is reconciled
over the whole text.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

WINDOW = 160
#: Neighbouring windows share this many characters, so every shorter span lies whole in one of them.
OVERLAP = 64
HIDDEN = 24
SYMBOLS = 134  # 0 is padding; ASCII has its own symbols, other characters one for each class
NEVER = -1e4

Span = tuple[int, int, int, float]  # kind, start, end, score


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    classes = {"Ll": 129, "Lu": 130, "L": 131, "N": 132}
    table = np.full(0x10000, 133, np.uint8)
    table[:128] = np.arange(1, 129)
    for code in range(128, 0x10000):
        category = unicodedata.category(chr(code))
        table[code] = classes.get(category, classes.get(category[0], 133))
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def symbols(codes: np.ndarray) -> np.ndarray:
    return _symbol_table()[np.minimum(codes, 0xFFFF)]


@dataclass
class Tagger:
    """Weights by name; tag 0 is outside, ``2k + 1`` begins kind k and ``2k + 2`` continues it."""

    weights: dict[str, np.ndarray]
    kinds: int

    def emissions(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores of all tags for windows ``x`` of symbols, both laid out time first."""
        w = self.weights
        ahead = _lstm(x, w["in_a"], w["rec_a"], trace)
        back = _lstm(x[::-1], w["in_b"], w["rec_b"], trace)[::-1]
        return np.concatenate([ahead, back], 2) @ w["out"] + w["bias"]

    def best_tags(self, e: np.ndarray) -> np.ndarray:
        """The best-scoring chain of tags of each window (Viterbi)."""
        moves = self.weights["chain"] + allowed(self.kinds)
        best, came = e[0] + allowed(self.kinds)[0], []
        for step in e[1:]:
            paths = best[:, :, None] + moves
            came.append(paths.argmax(1))
            best = np.take_along_axis(paths, came[-1][:, None], 1)[:, 0] + step
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(np.take_along_axis(back, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1])

    def spans(self, x: np.ndarray) -> list[list[Span]]:
        """Spans of each window of symbols (one row a window), scored by how far their tags beat the outside tag."""
        e = self.emissions(x.T)
        tags = self.best_tags(e)
        gain = np.take_along_axis(e, tags[:, :, None], 2)[:, :, 0] - e[:, :, 0]
        out: list[list[Span]] = [[] for _ in x]
        after = np.vstack([tags[1:], np.zeros_like(tags[:1])])
        for row, start in zip(*np.nonzero((tags % 2 == 1).T)):
            end = start + 1
            inside = tags[start, row] + 1
            while end < len(tags) and tags[end, row] == inside and after[end - 1, row] == inside:
                end += 1
            out[row].append((int(inside // 2 - 1), int(start), int(end), float(gain[start:end, row].sum())))
        return out


@lru_cache(maxsize=8)
def allowed(kinds: int) -> np.ndarray:
    """Zero for moves that keep spans well-formed: a tag that continues a kind follows a tag of that kind."""
    n = 2 * kinds + 1
    table = np.zeros((n, n), np.float32)
    for k in range(kinds):
        table[:, 2 * k + 2] = NEVER
        table[[2 * k + 1, 2 * k + 2], 2 * k + 2] = 0
    return table


def _lstm(x: np.ndarray, w_in: np.ndarray, w_rec: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of one layer. Gates lie side by side: input, forget, output, new value."""
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    c, hidden, steps = h, np.empty((*x.shape, HIDDEN), np.float32), []
    for t, now in enumerate(x):
        gates = np.tanh(w_in[now] + h @ w_rec)
        gates[:, : 3 * HIDDEN] = gates[:, : 3 * HIDDEN] * 0.5 + 0.5  # a logistic gate, its input halved
        i, f, o, u = np.split(gates, 4, 1)
        before, c = c, f * c + i * u
        squashed = np.tanh(c)
        if trace is not None:
            steps.append((gates, before, squashed, h))
        h = hidden[t] = o * squashed
    if trace is not None:
        trace.append((x, steps))
    return hidden


def _lstm_gradients(d_hidden: np.ndarray, trace: tuple, w_in: np.ndarray, w_rec: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, steps = trace
    d_gates = np.empty((*x.shape, 4 * HIDDEN), w_in.dtype)
    dh_next, dc = np.zeros_like(d_hidden[0]), np.zeros_like(d_hidden[0])
    for t in range(len(steps) - 1, -1, -1):
        gates, before, squashed, _ = steps[t]
        i, f, o, u = np.split(gates, 4, 1)
        dh = d_hidden[t] + dh_next
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * u, dc * before, dh * squashed, dc * i], 1)
        slope = 2 * gates * (1 - gates)
        slope[:, 3 * HIDDEN :] = 1 - u**2
        d_gates[t] = dz * slope
        dc = dc * f
        dh_next = d_gates[t] @ w_rec.T
    flat = d_gates.reshape(-1, 4 * HIDDEN)
    seen = np.zeros((len(w_in), x.size), w_in.dtype)
    seen[x.ravel(), np.arange(x.size)] = 1
    return seen @ flat, np.concatenate([h for *_, h in steps]).T @ flat


def _chain_gradients(e: np.ndarray, tags: np.ndarray, chain: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of the true chains by emissions and by moves."""
    move = np.exp(chain + allowed(kinds))
    seen = np.exp(e - e.max(2, keepdims=True))
    ahead, back = np.empty_like(seen), np.ones_like(seen)
    ahead[0] = seen[0] * np.exp(allowed(kinds)[0])
    ahead[0] /= ahead[0].sum(1, keepdims=True)
    for t in range(1, len(e)):
        ahead[t] = (ahead[t - 1] @ move) * seen[t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(len(e) - 2, -1, -1):
        back[t] = (back[t + 1] * seen[t + 1]) @ move.T
        back[t] /= back[t].sum(1, keepdims=True)
    chance = ahead * back
    chance /= chance.sum(2, keepdims=True)
    rest = seen[1:] * back[1:]
    total = ((ahead[:-1] @ move) * rest).sum(2, keepdims=True)
    n = e.shape[2]
    moves = move * ((ahead[:-1] / total).reshape(-1, n).T @ rest.reshape(-1, n))
    np.subtract.at(moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    chance -= np.eye(n, dtype=np.float32)[tags]
    return chance, moves


def train(x: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 400, batch: int = 64, rate: float = 0.015, seed: int = 7) -> Tagger:
    """Fit a tagger on windows of symbols and their tags, one row a window (Adam, falling step size).

    Windows come in random order, all of them before any comes again.
    """
    pick = np.random.default_rng(seed)
    n = 2 * kinds + 1
    draw = lambda *shape: (pick.normal(size=shape) * 0.2).astype(np.float32)
    w = {"in_a": draw(SYMBOLS, 4 * HIDDEN), "rec_a": draw(HIDDEN, 4 * HIDDEN), "in_b": draw(SYMBOLS, 4 * HIDDEN), "rec_b": draw(HIDDEN, 4 * HIDDEN),
         "out": draw(2 * HIDDEN, n), "bias": draw(n), "chain": draw(n, n)}
    for side in "ab":
        w[f"in_{side}"][:, HIDDEN : 2 * HIDDEN] += 0.5  # remember at first
    tagger, first, second, order = Tagger(w, kinds), {}, {}, pick.permutation(len(x))
    for done in range(1, steps + 1):
        while len(order) < batch:
            order = np.concatenate([order, pick.permutation(len(x))])
        rows, order = order[:batch], order[batch:]
        trace: list = []
        e = tagger.emissions(x[rows].T, trace)
        d_e, d_chain = _chain_gradients(e, tags[rows].T, w["chain"], kinds)
        hidden = [np.stack([s[0][:, 2 * HIDDEN : 3 * HIDDEN] * s[2] for s in passed]) for _, passed in trace]
        both = np.concatenate([hidden[0], hidden[1][::-1]], 2)
        d_both = d_e @ w["out"].T
        grads = {"out": both.reshape(-1, 2 * HIDDEN).T @ d_e.reshape(-1, n), "bias": d_e.sum((0, 1)), "chain": d_chain}
        grads["in_a"], grads["rec_a"] = _lstm_gradients(d_both[:, :, :HIDDEN], trace[0], w["in_a"], w["rec_a"])
        grads["in_b"], grads["rec_b"] = _lstm_gradients(d_both[::-1, :, HIDDEN:], trace[1], w["in_b"], w["rec_b"])
        size = np.sqrt(sum(float((g**2).sum()) for g in grads.values())) / len(rows)
        for name, g in grads.items():
            g = g / (len(rows) * max(size, 1.0))
            first[name] = 0.9 * first.get(name, 0) + 0.1 * g
            second[name] = 0.99 * second.get(name, 0) + 0.01 * g**2
            step = rate * (1 - done / (steps + 1)) * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
            w[name] -= (step * first[name] / (np.sqrt(second[name]) + 1e-6)).astype(np.float32)
    return tagger


def window_starts(length: int) -> range:
    """Where the windows of a text begin; the last reaches its end."""
    return range(0, max(length - OVERLAP, 1), WINDOW - OVERLAP)


def reconciled(found: list[tuple[int, list[Span]]], length: int) -> list[Span]:
    """One list of non-overlapping spans from the spans of a text's windows, given with each window's start.

    What touches an edge inside the text may be cut off; the next window sees
    it whole, unless it is about as long as the overlap, and then it is left
    out. Of all sets of spans that do not overlap, the one with the highest
    total score is taken.
    """
    whole = {
        (kind, at + start, at + end, score) for at, spans in found for kind, start, end, score in spans
        if (start > 0 or at == 0) and (at + end <= length if at + WINDOW >= length else end < WINDOW)
    }
    whole = sorted(whole, key=lambda s: (s[2], s[1]))
    ends = [s[2] for s in whole]
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)]  # total score, last span taken, place before it
    for i, (_, start, _, score) in enumerate(whole):
        before = bisect_right(ends, start, 0, i)
        taken = best[before][0] + max(score, 1e-6)
        best.append((taken, i, before) if taken > best[i][0] else (best[i][0], -1, i))
    out, at = [], len(whole)
    while at:
        _, taken, before = best[at]
        if taken >= 0:
            out.append(whole[taken])
        at = before
    return out[::-1]
