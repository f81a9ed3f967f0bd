"""Near copies and repeated passages against plain comparisons of all texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from rows import DOCUMENTS, SPACES, corpus, prose

from piilens.llm import near_copies, repeats


def ngrams(text):
    words = re.findall(SPACES, text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_links(rows):
    sets = [ngrams(r[1]) for r in rows]
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    return Counter((r[0], sum(near(sets[i], sets[j]) for j in range(len(rows)) if j != i)) for i, r in enumerate(rows))


def test_links_of_all_documents(spark):
    rows = corpus()
    got = near_copies.near_copies(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == plain_links(rows)
    group = {r.doc_id: r.group_id for r in got}
    assert [group[i] for i in range(5)] == [0, 0, 0, 0, 4]


def test_large_group_is_split_and_complete(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART", 7)
    base = prose(9, 200).split()
    rows = [(i, " ".join([*base[: 190 - i % 25], f"end{i}"]), None, None, None) for i in range(60)]
    got = near_copies.near_copies(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == plain_links(rows)


def test_one_of_each_group_stays(spark):
    kept = near_copies.without_near_copies(spark.createDataFrame(corpus(), DOCUMENTS))
    assert kept.columns == ["doc_id", "text", "n_words", "row", "node"]
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 4, 7, 8, 9, 10} <= ids and not ids & {1, 2, 3, 11}


def test_rows_go_by_id_and_text(spark):
    other = prose(50, 80)
    rows = [*corpus(), (2, other, None, None, 7), (0, prose(51, 80), None, None, 7), (None, other, None, None, 7)]
    kept = Counter((r.doc_id, r.text) for r in near_copies.without_near_copies(spark.createDataFrame(rows, DOCUMENTS)).collect())
    copies = {(i, rows[i][1]) for i in (1, 2, 3, 6, 11)}
    assert kept == Counter({(r[0], r[1]) for r in rows} - copies)


def test_pruning_keeps_similar_pairs():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 60000, (300, near_copies.VALUES)).astype(np.uint16)
    b = np.where(rng.random(a.shape) < 0.8, a, 60001).astype(np.uint16)
    i, j = near_copies.surviving_pairs(a, b)
    assert {(k, k) for k in range(300)} == set(zip(i.tolist(), j.tolist(), strict=True))


@pytest.mark.parametrize("window", [20, 3])
def test_repeated_windows(spark, window):
    rows = corpus()
    got = repeats.without_repeats(spark.createDataFrame(rows, DOCUMENTS), window=window).collect()
    seen, want = set(), {}
    for key, text in sorted({(r[0], r[1] or "") for r in rows}):
        words = re.findall(SPACES, text)
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            part = tuple(words[at : at + window])
            if part in seen:
                gone[at : at + window] = [True] * window
            seen.add(part)
        want[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, sum(s.end - s.start for s in r.removed), r.kept) == want[r.doc_id]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert near_copies.near_copies(none).collect() == []
    assert repeats.without_repeats(none).collect() == []
