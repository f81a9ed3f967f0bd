"""Tags of whole texts against all sequences of tags written out."""

from __future__ import annotations

from itertools import product

import numpy as np

from piilens.operators.tag_chain import STRETCH, best_tags, chances, fit_moves, seen_moves, well_formed

TAGS = ("B-LOC", "B-PER", "I-LOC", "I-PER", "O")


def test_best_tags_and_chances_equal_all_sequences_written_out():
    random = np.random.default_rng(3)
    moves = well_formed(TAGS) + random.normal(size=(6, 5))
    lengths = np.array([2, 0, 4, 1, 3, 4, 0])
    scores = random.normal(size=(lengths.sum(), 5)) * 2
    best, (chance, expected) = best_tags(scores, lengths, moves), chances(scores, lengths, moves)
    at, all_moves = 0, np.zeros(moves.shape)
    for n in lengths[lengths > 0]:
        every = np.array(list(product(range(5), repeat=n)))
        before = np.column_stack([np.full(len(every), 5), every[:, :-1]])
        total = scores[at + np.arange(n), every].sum(1) + moves[before, every].sum(1)
        share = np.exp(total - total.max())
        share /= share.sum()
        assert best[at : at + n].tolist() == every[total.argmax()].tolist()
        for i in range(n):
            assert np.allclose(chance[at + i], np.bincount(every[:, i], share, 5))
            np.add.at(all_moves, (before[:, i], every[:, i]), share)
        at += n
    assert np.allclose(expected, all_moves)


def test_names_go_on_only_after_their_own_label():
    random = np.random.default_rng(4)
    lengths = random.integers(0, 9, 300)
    tags = best_tags(random.normal(size=(lengths.sum(), 5)) * 5, lengths, well_formed(TAGS))
    seen = seen_moves(tags, lengths, len(TAGS))
    assert seen.sum() == lengths.sum() and not seen[well_formed(TAGS) < 0].any()
    assert seen[0, 2] and seen[1, 3] and not seen[-1, 2:4].any()


def test_no_texts_have_no_tags():
    none, moves = np.zeros((0, 5)), well_formed(TAGS)
    for lengths in (np.zeros(0, np.int64), np.zeros(3, np.int64)):
        assert best_tags(none, lengths, moves).tolist() == [] and not chances(none, lengths, moves)[1].any()
        assert not seen_moves(np.zeros(0, np.int64), lengths, 5).any()


def test_moves_of_one_long_text_are_expected_as_often_as_seen():
    random = np.random.default_rng(5)
    onward, known = np.array([0.1, 0.6]), [0]  # the chance of the second tag after each tag
    for draw in random.random(40 * STRETCH + 7):
        known.append(int(draw < onward[known[-1]]))
    known, length = np.array(known), np.array([len(known)])
    heard = np.where(random.random(len(known)) < 0.9, known, 1 - known)
    scores = np.log(np.where(np.arange(2) == heard[:, None], 0.9, 0.1))
    moves = fit_moves(scores, length, known, well_formed(("B-A", "O")))
    assert np.allclose(chances(scores, length, moves)[1], seen_moves(known, length, 2), rtol=0.1, atol=1)
