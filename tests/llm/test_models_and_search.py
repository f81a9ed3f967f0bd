"""Exact search against brute force, and held-out accuracy of the trained models."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from rows import DOCUMENTS, corpus

from piilens.llm import language_model, search, toxicity
from piilens.llm.text import text_slices


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] + rng.normal(size=8) * 0.1)]) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(7)] + [(2000, None), (2001, [None] * 8), (2002, [math.nan] * 8), (2003, [1.0]), (None, rows[1][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in search.nearest(table.where("vec_id % 50 = 0"), table, k=5, scale=256.0).collect()}
    ids = np.array([r[0] for r in rows[:907]])
    points = np.floor(256 * np.array([r[1] for r in rows[:907]])).astype(np.int64)
    want = set()
    for q in range(0, 907, 50):
        scores = points @ points[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want |= {(q, k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(order)}
    assert got == want


def test_chain_finds_held_out_rows(spark):
    # Insults are made-up words; some toxic texts hold only one.
    pick = random.Random(2)
    texts = []
    for i in range(900):
        words = [f"w{pick.randrange(300)}" for _ in range(60)]
        if i % 5 == 0:
            words[pick.randrange(60)] = f"Insult{pick.randrange(3)}"
        texts.append((i, " ".join(words), "x", "y", 0))
    docs = spark.createDataFrame(texts, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(3, None)], "doc_id long, toxic int")
    chain = toxicity.fit_toxicity(docs, labels, {"clean": "toxic = 0", "toxic": "toxic = 1"})
    got = toxicity.toxicity(docs.withColumnRenamed("row", "toxic"), chain).collect()
    unseen = [r for r in got if r.doc_id >= 500]
    assert sum(r.toxic == (r.doc_id % 5 == 0) for r in unseen) > 0.98 * len(unseen)


def test_chain_without_labels_or_texts(spark):
    docs = spark.createDataFrame(corpus(), DOCUMENTS)
    chain = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), {"toxic": "toxic = 1"})
    assert not any(r.toxic for r in toxicity.toxicity(docs, chain).collect())


def test_scores_beat_word_counts_on_held_out_texts(spark):
    pick = random.Random(4)
    rows = list(corpus())
    for i in range(100, 700):
        language = "abcd"[i % 4]
        rows.append((i, " ".join(language + "xyzuv"[pick.randrange(5)] * (1 + pick.randrange(3)) for _ in range(120)), None, None, None))
    got = language_model.text_scores(spark.createDataFrame(rows, DOCUMENTS)).collect()
    low = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    split = lambda text: [*"".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low(text)).split(" ")]
    tokens = lambda text: [*(w for w in split(text) if w), None]
    held_out = lambda key: zlib.crc32(str(key).encode()) % 10 == 0
    counts = Counter(w for r in rows if not held_out(r[0]) for w in tokens(r[1]))
    total = sum(counts.values())
    texts = {r[0]: tokens(r[1]) for r in rows}
    assert len(got) == len(rows)
    for r in got:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(counts[w] > 0 for w in own), total, held_out(r.doc_id))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score)
    unseen = [r for r in got if r.held_out and r.doc_id >= 100]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_every_document_forms_topics(spark):
    # A rare register, one document in 400, gets a topic of its own that counts all of its documents.
    pick = random.Random(4)
    letter = lambda i: "z" if i % 400 == 7 else "abcd"[i % 4]
    rows = [(i, " ".join(letter(i) + str(pick.randrange(40)) for _ in range(60))) for i in range(3000)]
    topics = language_model._topics(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    texts = next(text_slices(pa.array([r[1] for r in rows]), 1 << 30))
    starts, ends, first = texts.words(language_model.NOT_SPACE)
    found = topics.of(texts.hashes(starts, ends), np.repeat(np.arange(len(rows)), np.diff(first)), len(rows))
    rare = {int(found[i]) for i in range(3000) if letter(i) == "z"}
    assert len(rare) == 1 and not rare & {int(found[i]) for i in range(3000) if letter(i) != "z"}
    trained = [i for i in range(3000) if zlib.crc32(str(i).encode()) % 10]
    size = np.exp(topics.prior[rare.pop()]) * (len(trained) + language_model.TOPICS) - 1
    assert math.isclose(size, sum(letter(i) == "z" for i in trained), abs_tol=0.01)


def test_attention_trains_on_every_text(spark):
    ids = [i for i in range(20) if zlib.crc32(str(i).encode()) % 10][:8]
    rows = [(i, " ".join(f"{'abcd'[n % 4]}{chr(101 + k)}" for k in range(20)) if n else "") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    file = language_model.vocabulary(spark, None)
    share = spark.sparkContext.broadcast
    corpus = language_model._gather(language_model._word_counts(docs, share(language_model._topics(docs))), file)[0]
    follow = language_model._trained(docs, file, share(corpus)).follow
    assert (np.abs(follow).max(1) > 0).sum() > 10


def test_unlisted_words_score_by_their_counts(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(i, " ".join("abcd"[i % 4] + str(int(pick.expovariate(0.05))) for _ in range(50))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # The same attention for both, since it learns from listed words.
    monkeypatch.setattr(language_model, "_trained", lambda *_: language_model.Attention.new())
    scores = lambda: {r.doc_id: r.score for r in language_model.text_scores(docs).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "LISTED_WORDS", 20)
    short = scores()
    assert all(math.isclose(whole[i], short[i], rel_tol=1e-5) for i in whole)


def test_chances_of_all_next_words_add_up_to_one(spark):
    # Words of the training texts go on in many ways: each of their beginnings is a possible word too.
    pick = random.Random(9)
    word = lambda: ",".join(pick.choice("abé") for _ in range(pick.randrange(1, 7)))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(40))) for i in range(60)], "doc_id long, text string")
    file = language_model.vocabulary(spark, None)
    share = spark.sparkContext.broadcast
    corpus = language_model._gather(language_model._word_counts(docs, share(language_model._topics(docs))), file)[0]
    every = [",".join(letters) for n in range(1, 8) for letters in product("abéÉ", repeat=n)]
    texts = next(text_slices(pa.array([" ".join(every)]), 1 << 30))
    starts, ends, _ = texts.words(language_model.NOT_SPACE)
    encoder = language_model.WordIds(file.value)
    assert 0.5 < np.exp(corpus.spelling(texts, starts, ends, encoder)).sum() <= 1  # the rest is for other and longer words
    likely, likelihood = language_model._next_words(texts, (starts, ends), np.zeros(len(starts), np.int64), encoder, corpus)[5:7]
    total = likely.sum(0) + likelihood[-1]
    assert (total > 0.9).all() and (total <= 1 + 1e-9).all()


def test_very_long_words_have_a_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "x" * 5000), (3, "É" * 4000 + " a"), (4, "　\x00")], "doc_id long, text string")
    assert all(math.isfinite(r.score) and r.score < 0 for r in language_model.text_scores(docs).collect())
