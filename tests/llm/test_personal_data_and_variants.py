"""Personal data, clusters and spelling variants against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from piilens.llm import char_tagger, personal_data
from piilens.llm.clusters import clusters
from piilens.llm.variants import corpus_words, spelling_variants

from rows import DOCUMENTS, corpus


# ---------------------------------------------------------------------------
# Personal data. All names, numbers and addresses are made up for the tests.


@pytest.fixture(scope="module")
def tagger(spark):
    pick = random.Random(3)
    number = lambda: f"({pick.randrange(100, 999)}) {pick.randrange(1000, 9999)}-{pick.randrange(1000, 9999)}"
    rows = []
    words = ["call", "me", "on", "or", "visit", "us", "please", "write", "to", "order", "from", "10.1.2.3", "77"]
    some = lambda: " ".join(pick.choices(words, k=pick.randrange(1, 9)))
    for i in range(500):
        before, phone = f"{some()} ", number()
        spans = [("PHONE_NUMBER", len(before), len(before) + len(phone)), ("PERSON", 0, 2), ("PHONE_NUMBER", 3, 3)]
        rows.append((f"{before}{phone} {some()} {pick.randrange(10**5)} {some()}", spans if i % 25 else None))
    labelled = spark.createDataFrame(rows, "text string, spans array<struct<label:string,start:int,end:int>>")
    return personal_data.fit_tagger(labelled.where("spans is not null"), spark.createDataFrame(corpus(), DOCUMENTS))


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    count = lambda m: len(re.sub("[^0-9]", "", m))
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= count(m) <= 19 and personal_data.luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= count(m) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, holds) in enumerate(rules) for m in re.finditer(p, text) if holds(m[0]))


def test_check_digits():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112") and personal_data.luhn("79927398713")


def test_patterns_find_what_plain_searches_find():
    pick = random.Random(11)
    parts = ["a", "b.c", "@", ".", "_", "x@y.z", "1", "255", "256", "0001", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "é", "\n", "+1 (555) 010-9999"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(30)))
        assert sorted((s, k, e) for k, kind in enumerate(personal_data.KINDS) for s, e in kind.spans(text)) == by_pattern(text), text


def test_learned_spans_join_those_of_the_patterns(spark, tagger):
    texts = ["please call (852) 9123-4567 or write to ann.b@mail.test or 10.0.0.1", None, "", "no data here", "+1 (555) 010-9999 " * 300, "9" * 200_000 + "@", "a" * 300_000 + "@"]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)] + [(0, texts[0], None, None)], "doc_id long, text string, spans string, id long")
    rows = personal_data.personal_spans(docs, tagger).collect()
    got = {r.doc_id: r.spans for r in rows}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in got[i] if not s.learned] == (by_pattern(text or "") if i < 5 else [])
    assert [(s.start, s.end) for s in got[0] if s.learned] == [(12, 27)]
    assert not any(s.learned for i in (1, 2, 3) for s in got[i])
    assert personal_data.personal_spans(docs.limit(0), tagger).count() == 0


def test_unread_windows_hold_no_spans(tagger, monkeypatch):
    pick = random.Random(5)
    texts = [" ".join(pick.choices(["call", "us", "(852) 9123-4567", "order", "77", "thing"], weights=[9, 9, 1, 9, 1, 9], k=400)) for _ in range(6)]
    some = personal_data._learned(texts, tagger)
    windows = [[(at, tagger.spans(np.pad(x := char_tagger.symbols(char_tagger.code_points(t)[at : at + 160]), (0, 160 - len(x)))[None])[0])
                for at in char_tagger.window_starts(len(t))] for t in texts]
    kept = lambda t, s: re.search("[0-9@]", t[s[1] : s[2]]) and personal_data.KINDS[s[0]].possible(t[s[1] : s[2]])
    every = [[s for s in char_tagger.reconciled(w, len(t)) if kept(t, s)] for t, w in zip(texts, windows)]
    assert [[s[:3] for s in spans] for spans in some] == [[s[:3] for s in spans] for spans in every] and any(some)


def test_reconciling_takes_the_best_set_of_spans():
    width, step = char_tagger.WINDOW, char_tagger.WINDOW - char_tagger.OVERLAP
    cut, whole = (0, width - 4, width, 9.0), (0, width - 4 - step, width + 6 - step, 3.0)
    assert char_tagger.reconciled([(0, [cut]), (step, [whole])], 900) == [(0, width - 4, width + 6, 3.0)]
    assert char_tagger.reconciled([(0, [(0, 2, 9, 3.0), (1, 1, 4, 2.0), (1, 5, 10, 2.0)])], 900) == [(1, 1, 4, 2.0), (1, 5, 10, 2.0)]


def test_gradients_are_slopes_of_the_likelihood():
    pick = np.random.default_rng(1)
    chain, e, tags = pick.normal(size=(3, 3)), pick.normal(size=(3, 1, 3)), np.array([[0], [1], [2]])
    moves = lambda a: a + char_tagger.allowed(1)

    def loss(chain, e):
        score = lambda path: moves(chain * 0)[0, path[0]] + sum(e[t, 0, k] for t, k in enumerate(path)) + sum(moves(chain)[a, b] for a, b in zip(path, path[1:]))
        every = [score((a, b, c)) for a in range(3) for b in range(3) for c in range(3)]
        return np.log(np.exp(every).sum()) - score((0, 1, 2))

    by_e, by_chain = char_tagger._chain_gradients(e, tags, chain, 1)
    for at in np.ndindex(3, 1, 3):
        step = np.zeros_like(e)
        step[at] = 1e-5
        assert by_e[at] == pytest.approx((loss(chain, e + step) - loss(chain, e - step)) / 2e-5, abs=1e-5)
    step = np.zeros_like(chain)
    step[0, 1] = 1e-5
    assert by_chain[0, 1] == pytest.approx((loss(chain + step, e) - loss(chain - step, e)) / 2e-5, abs=1e-5)


# ---------------------------------------------------------------------------
# Clusters.


def test_clusters_like_plain_python(spark):
    from hashlib import sha256

    pick = random.Random(2)
    vectors = [[pick.uniform(-1, 1) for _ in range(3)] for _ in range(40)] + [[0.5, 0.5, 0.5]] * 30
    odd = [None, [1.0, None, 2.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0], []]
    rows = [(i, v, "clash", 1) for i, v in enumerate(vectors + odd)] + [(3, vectors[3], None, 2)]
    schema = "vec_id long, embedding array<double>, v string, cluster int"
    whole = [(i, tuple(int(x * 16 // 1) for x in v)) for i, v, *_ in rows if v in vectors]
    centroids = [v for _, v in sorted(whole, key=lambda r: (sha256(f"s:{r[0]}".encode()).hexdigest(), r[1]))[:4]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(3):
        groups = [[v for _, v in whole if near(v)[1] == i] for i in range(4)]
        centroids = [tuple(sum(x) // len(g) for x in zip(*g)) if g else c for g, c in zip(groups, centroids)]
    inertia = Counter()
    for _, v in whole:
        inertia[near(v)[1]] += near(v)[0]
    want = Counter((i, near(v)[1], near(v)[0], inertia[near(v)[1]], inertia.total(), centroids[near(v)[1]]) for i, v in whole)
    table = spark.createDataFrame(rows, schema)
    options = dict(k=4, rounds=3, length=3, scale=16.0, seed="s")
    found = clusters(table, **options)
    assert Counter((*r[:-1], tuple(r.centroid)) for r in found.collect()) == want
    nothing = clusters(table.limit(0), **options)
    assert nothing.count() == 0 and nothing.dtypes == found.dtypes
    assert clusters(table.where("vec_id < 2"), **options).select("distance").distinct().collect() == [(0,)]
    with pytest.raises(Exception, match="beyond"):
        clusters(spark.createDataFrame([(1, [1e30, 0.0, 0.0])], "vec_id long, embedding array<double>"), **options).collect()


# ---------------------------------------------------------------------------
# Spelling variants.


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("least", [1, 4])
def test_variants_like_all_pairs(spark, least):
    pick = random.Random(least)
    counts = {"".join(pick.choices("aabé", k=pick.randrange(1, 8))): pick.choice([1, 2, 3, 25, 300, 4000]) for _ in range(260)}
    rows = [(word, "clash", None) for word, n in counts.items() for _ in range(n)] + [(None, "x", 1), ("", "x", 1)] * 3
    words = spark.createDataFrame(rows, "word string, n string, root long")
    known = {w: n for w, n in counts.items() if len(w) >= least and n >= 2}
    near = {w: [v for v in known if one_letter_apart(v, w)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: b if b and known[b] >= 10 * known[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    rows = spelling_variants(words, least_letters=least).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ÉTUDIER Letters1letters, abc", 5), (2, None, 5), (3, "", 5), (1, "ÉTUDIER", 5)], "doc_id long, text string, word long")
    assert sorted(map(tuple, corpus_words(docs).collect())) == [(1, "letters"), (1, "letters"), (1, "Étudier"), (1, "Étudier")]
