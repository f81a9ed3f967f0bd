"""Tags of whole texts under scores for each token and scores for each move from one tag to the next.

Many texts are worked on side by side: step ``t`` handles token ``t`` of every
text that has one, and arrays are put in the order of the steps for that. Texts lie end to end in the arrays, ``lengths`` tells them
apart. ``moves`` holds one row per earlier tag and a last one for the start of a
text; all scores are natural logs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NEVER = -1e9
#: Most passes over the texts to learn the moves.
PASSES = 12
#: Longest stretch of a text that is looked at as a whole to learn the moves.
STRETCH = 200


def well_formed(tags: Sequence[str]) -> np.ndarray:
    """Moves that are all equally good, except that a name goes on (``I``) only after a token of its own label."""
    moves = np.zeros((len(tags) + 1, len(tags)))
    for i, tag in enumerate(tags):
        if tag[0] == "I":
            moves[[j for j, before in enumerate([*tags, ""]) if before[1:] != tag[1:]], i] = NEVER
    return moves


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """The order of all tokens by step, longest texts first, and for each step but the first its tokens and those before them."""
    rank = np.argsort(np.argsort(-lengths, kind="stable"), kind="stable")
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ends = np.cumsum(np.bincount(steps)).tolist()
    begins = [0, *ends]
    pairs = [(slice(at, end), slice(before, before + end - at)) for before, at, end in zip(begins, ends, ends[1:])]
    return np.lexsort((np.repeat(rank, lengths), steps)), pairs


def best_tags(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely sequence of tags of each text (Viterbi's algorithm)."""
    order, steps = _side_by_side(lengths)
    scores = scores[order]
    best, before = scores + moves[-1], np.zeros(scores.shape, np.int64)
    for at, last in steps:
        paths = best[last][:, :, None] + moves[:-1]
        before[at] = paths.argmax(1)
        best[at] = paths.max(1) + scores[at]
    tags = best.argmax(1)  # holds for the last token of each text; the others follow from the one after
    for at, last in reversed(steps):
        tags[last] = np.take_along_axis(before[at], tags[at, None], 1)[:, 0]
    out = np.empty_like(tags)
    out[order] = tags
    return out


def chances(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each tag at each token, given its whole text, and how often each move is expected in all texts.

    ``before`` names the row of ``moves`` that leads to each text's first token, by default the last.
    """
    if before is None:
        before = np.full(len(lengths), len(moves) - 1)
    first, before = (np.cumsum(lengths) - lengths)[lengths > 0], before[lengths > 0]
    order, steps = _side_by_side(lengths)
    # Chances of each step are scaled to a sum of 1, so that long texts need no logs.
    likely = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -200))[order]
    move = np.exp(moves - moves.max())
    ahead, behind, onward = np.empty(scores.shape), np.ones(scores.shape), np.zeros(scores.shape)
    begin = np.argsort(-lengths[lengths > 0], kind="stable")  # the first step holds the first token of each text, longest first
    paths = likely[: len(begin)] * move[before[begin]]
    ahead[: len(begin)] = paths / paths.sum(1, keepdims=True)
    for at, last in steps:
        paths = ahead[last] @ move[:-1]
        paths *= likely[at]
        paths /= paths.sum(1, keepdims=True)
        ahead[at] = paths
    for at, last in reversed(steps):
        ways = likely[at] * behind[at]
        back = ways @ move[:-1].T
        total = np.einsum("ij,ij->i", ahead[last], back)[:, None]
        onward[at] = ways / total
        behind[last] = back / total
    chance, expected = np.empty_like(ahead), np.zeros(moves.shape)
    chance[order] = ahead * behind
    if steps:
        earlier = np.concatenate([np.arange(last.start, last.stop) for _, last in steps])
        expected[:-1] = ahead[earlier].T @ onward[steps[0][0].start :] * move[:-1]
    np.add.at(expected, before, chance[first])
    return chance, expected


def seen_moves(tags: np.ndarray, lengths: np.ndarray, count: int) -> np.ndarray:
    """How often each move occurs in tagged texts."""
    before = np.concatenate([[count], tags[:-1]])[: len(tags)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = count
    return np.bincount(before * count + tags, minlength=(count + 1) * count).reshape(count + 1, count)


def fit_moves(scores: np.ndarray, lengths: np.ndarray, known: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Scores under which each move is expected as often as it is seen, which makes the known tags most likely.

    Long texts are cut into stretches that each go on from the known tag before them.
    """
    seen = seen_moves(known, lengths, scores.shape[1])
    steps = np.arange(len(known)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first = np.flatnonzero(steps % STRETCH == 0)
    before = np.where(steps[first] == 0, scores.shape[1], known[first - 1])
    lengths = np.diff(first, append=len(known))
    for _ in range(PASSES):
        change = np.log((seen + 0.5) / (chances(scores, lengths, moves, before)[1] + 0.5))
        moves = np.where(moves > NEVER / 2, moves + change, moves)
        if np.abs(change).max() < 0.05:
            break
    return moves
