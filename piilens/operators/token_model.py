"""A trained named-entity tagger: tokens are judged by their neighbourhoods, and tagged as whole sequences.

A text is cut into tokens: runs of letters, runs of digits, and single other
characters, Chinese, Japanese and Korean ones included. A linear model over the
tokens around each one gives the chance of every tag: outside (``O``), or the
beginning (``B``) or inside (``I``) of a name. Learned scores for each move from
one tag to the next then decide between whole sequences of tags. Training,
scoring and tests share the features defined here;
:mod:`piilens.plans.training` fits the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd

from piilens.operators.tag_chain import best_tags, chances

REACH = 3
#: Tokens tagged at once, about; bounds the memory of a batch of long texts.
TOGETHER = 400_000
#: Times that training goes over its tokens, most tokens between two changes of the weights, and the size of the first change.
ROUNDS, STEP, RATE = 2, 8192, 0.2
OUTSIDE = "O"
_SINGLE = "⺀-鿿가-힯豈-﫿"
_TOKEN = re.compile(rf"[^\W\d_{_SINGLE}]+|\d+|\S")


def tokens(text: str) -> list[tuple[str, int, int]]:
    """Each token with its place in code points, end exclusive."""
    return [(m.group(), m.start(), m.end()) for m in _TOKEN.finditer(text)]


@lru_cache(maxsize=100_000)
def shape(word: str) -> str:
    """What a token looks like: digits, upper case, capitalised, lower case, or the script's own letters."""
    if word.isdigit():
        return "9"
    if not word.isalpha():
        return word
    if word.isupper() and len(word) > 1:
        return "XX"
    return "Xx" if word[0].isupper() else "xx" if word[0].islower() else "c"


PARTS = {"word": lambda word: word, "end": lambda word: word[-3:], "shape": shape}
#: What the model knows about a token: a name, and which parts of which tokens around it are looked at together.
FEATURES: tuple[tuple[str, tuple[tuple[str, int], ...]], ...] = (
    *((str(at), (("word", at),)) for at in range(-REACH, REACH + 1)),
    ("end", (("end", 0),)),
    ("before", (("word", -2), ("word", -1))),
    ("after", (("word", 1), ("word", 2))),
    ("shapes", tuple(("shape", at) for at in range(-2, 3))),
    ("from", (("word", -1), ("shape", 0))),
    ("to", (("shape", 0), ("word", 1))),
    ("second", (("word", -2), ("shape", -1), ("shape", 0))),
)
_NUMBER = {name: i for i, (name, _) in enumerate(FEATURES)}
#: Odd factors that tell features and their parts apart in a key; the last column stands for the feature itself.
_FACTORS = np.random.default_rng(1).integers(1, 2**63, (len(FEATURES), 6), np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(parts: Iterable[str]) -> np.ndarray:
    return np.array([hash(part) for part in parts], np.int64).view(np.uint64)


def end_to_end(texts: Sequence[Sequence[str]]) -> tuple[list[str], np.ndarray]:
    """The words of all texts in one list, with ``REACH`` empty ones around each text, and the places of the real ones."""
    words, gap = [""] * REACH, [""] * REACH
    for own in texts:
        words += own
        words += gap
    lengths = [len(own) for own in texts]
    return words, np.arange(sum(lengths)) + REACH * np.repeat(np.arange(1, len(texts) + 1), lengths)


def feature_keys(words: Sequence[str], at: np.ndarray) -> np.ndarray:
    """One row per feature and one column per token: numbers that are equal where features are, within this process."""
    which, distinct = pd.factorize(np.array(words, object))
    parts = {kind: _hashes(map(part, distinct))[which] for kind, part in PARTS.items()}
    keys = np.repeat(_FACTORS[:, -1:], len(at), axis=1)
    for i, (_, looked_at) in enumerate(FEATURES):
        for j, (kind, away) in enumerate(looked_at):
            keys[i] += parts[kind][at + away] * _FACTORS[i, j]
    return keys


def feature_name(feature: int, words: Sequence[str], at: int) -> str:
    """A feature of the token at ``at`` written out, as models are stored."""
    name, looked_at = FEATURES[feature]
    return f"{name}:{' '.join(PARTS[kind](words[at + away]) for kind, away in looked_at)}"


def named_keys(names: Sequence[str]) -> np.ndarray:
    """The keys of features that are written out; tokens hold no white space, so it parts them."""
    keys = np.zeros(len(names), np.uint64)
    split = [name.split(":", 1) for name in names]
    number = np.array([_NUMBER[name] for name, _ in split], np.int64)
    parts = [rest.split(" ") for _, rest in split]
    for j in range(_FACTORS.shape[1] - 1):
        has = np.array([len(own) > j for own in parts], bool)
        keys[has] += _hashes(own[j] for own in parts if len(own) > j) * _FACTORS[number[has], j]
    return keys + _FACTORS[number, -1]


def _first(codes: np.ndarray, count: int) -> np.ndarray:
    """Where each code occurs first."""
    first = np.zeros(count, np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return first


def fit_weights(texts: Sequence[Sequence[str]], tags: np.ndarray, count: int, kept: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression of the tags (numbers below ``count``) of all tokens.

    Gives the ``kept`` most frequent features that occur more than once, how
    often each occurs, and their weights with a last row for the intercept.
    """
    words, at = end_to_end(texts)
    keys, whole = feature_keys(words, at), tags.astype(np.uint64)
    for row in keys:
        whole = whole * _FACTORS[0, 0] + row
    which, distinct = pd.factorize(whole)  # equal tokens in equal neighbourhoods train as one
    one, alike = _first(which, len(distinct)), np.bincount(which).astype(float)
    at, tags, keys = at[one], tags[one], keys[:, one]
    codes, distinct = pd.factorize(keys.ravel())
    often = np.bincount(codes, np.tile(alike, len(keys)), len(distinct)).astype(np.int64)
    common = np.argsort(-often, kind="stable")[:kept]
    common = common[often[common] > 1]
    names = [feature_name(i // len(at), words, at[i % len(at)]) for i in _first(codes, len(distinct))[common].tolist()]
    place = np.full(len(distinct), len(common) + 1, np.int32)  # the last row of weights is for all other features and stays 0
    place[common] = np.arange(len(common))
    known = np.vstack([place[codes].reshape(len(FEATURES), -1), np.full((1, len(at)), len(common), np.int32)])

    weights, squares = np.zeros((len(common) + 2, count)), np.full((len(common) + 2, count), 1e-8)
    size, change = np.empty_like(weights), np.empty_like(weights)
    random, step = np.random.default_rng(1), min(len(at) // 64 + 1, STEP)
    for _ in range(ROUNDS):
        order = random.permutation(len(at))
        for begin in range(0, len(order), step):
            own = order[begin : begin + step]
            near = known[:, own]
            wrong = np.exp(_log_chances(sum(weights[row] for row in near)))
            wrong[np.arange(len(own)), tags[own]] -= 1
            wrong *= alike[own, None]
            for tag, side in enumerate(wrong.T):
                change[:, tag] = np.bincount(near.ravel(), np.tile(side, len(near)), len(weights))
            change[-1] = 0
            squares += np.multiply(change, change, out=size)
            change /= np.sqrt(squares, out=size)
            weights -= np.multiply(change, RATE, out=change)
    return names, often[common], weights[:-1]


def _log_chances(score: np.ndarray) -> np.ndarray:
    score = score - score.max(1, keepdims=True)
    return score - np.log(np.exp(score).sum(1, keepdims=True))


def tags_of(found: Sequence[tuple[str, int, int]], names: Iterable[tuple[str, int, int]]) -> list[str]:
    """The tag of each token under ``(label, start, end)`` names; longer names go first.

    Names that begin or end inside a token, and names that overlap one already
    taken, are left out.
    """
    tags = [OUTSIDE] * len(found)
    first = {start: i for i, (_, start, _) in enumerate(found)}
    last = {end: i for i, (_, _, end) in enumerate(found)}
    for label, start, end in sorted(names, key=lambda n: (n[1] - n[2], n[1], n[0])):
        a, b = first.get(start), last.get(end)
        if a is None or b is None or b < a or any(t != OUTSIDE for t in tags[a : b + 1]):
            continue
        tags[a : b + 1] = [f"B-{label}", *[f"I-{label}"] * (b - a)]
    return tags


@dataclass(frozen=True)
class TokenModel:
    """Weights of each feature for each tag, and scores of moves between tags; also the picklable factory of its own tagger."""

    key: str
    tags: tuple[str, ...]
    vocabulary: tuple[str, ...]
    weights: np.ndarray  # one row per feature, and a last one for the intercept
    moves: np.ndarray  # one row per earlier tag, and a last one for the start of a text

    def __call__(self) -> TokenTagger:
        return TokenTagger(self)


class TokenTagger:
    """Names in texts as ``(label, start, end, confidence)``; names of one text do not overlap."""

    def __init__(self, model: TokenModel) -> None:
        self.tags, self.intercept, self.moves = model.tags, model.weights[-1], model.moves
        self.place = pd.Index(named_keys(model.vocabulary))
        self.weights = np.vstack([model.weights[:-1], np.zeros(len(model.tags))])  # the last row is for features that are not known

    def scores(self, texts: Sequence[Sequence[str]]) -> np.ndarray:
        """The log of each tag's chance by the neighbourhood alone, for the words of all texts end to end."""
        score = self.intercept
        for keys in feature_keys(*end_to_end(texts)):
            score = score + self.weights[self.place.get_indexer(keys)]
        return _log_chances(score)

    def __call__(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, float]]]:
        names, found, size = [], [], 0
        for text in texts:
            found.append(tokens(text))
            size += len(found[-1])
            if size >= TOGETHER:
                names += self._names(found)
                found, size = [], 0
        return names + self._names(found)

    def _names(self, found: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int, float]]]:
        lengths = np.array([len(own) for own in found], np.int64)
        scores = self.scores([[word for word, _, _ in own] for own in found])
        best = best_tags(scores, lengths, self.moves)
        sure = np.minimum(chances(scores, lengths, self.moves)[0][np.arange(len(best)), best], 1).tolist()
        tags, out, at = [self.tags[i] for i in best.tolist()], [], 0
        for own in found:
            names: list[tuple[str, int, int, float]] = []
            for (_, start, end), tag, chance in zip(own, tags[at : at + len(own)], sure[at : at + len(own)], strict=True):
                if tag[0] == "B":
                    names.append((tag[2:], start, end, chance))
                elif tag[0] == "I":
                    label, begin, _, least = names[-1]
                    names[-1] = (label, begin, end, min(least, chance))
            out.append(names)
            at += len(own)
        return out
