"""Findings backed by words just before them. All contacts are made up for the tests."""

from __future__ import annotations

import random
import re
import unicodedata

from piilens import jobs
from piilens.operators import detectors as D
from piilens.plans.near_words import letter_runs, near_words_profile
from piilens.sources.cells import CELL_SCHEMA

from helpers import rows_of


def test_letter_runs():
    pick = random.Random(6)
    for _ in range(500):
        text = "".join(pick.choices("aÉß中²½Ⅷ٣_1 -é́ .", k=12))
        marked = "".join("x" if unicodedata.category(c)[0] == "L" else " " for c in text)
        assert list(letter_runs(text)) == [(m.end(), text[m.start() : m.end()].lower()) for m in re.finditer("x+", marked)]


def test_distance_decides(spark):
    far = "Call back. " + "This is a sentence of words. " * 10
    values = {
        "Call back on 91234567": 0.75, "call a b c d 91234567": 0.75, "call a b c d e 91234567": 0.4, far + "91234567": 0.4,
        "91234567 call": 0.4, "recall 91234567": 0.4, "CALL² 91234567": 0.75, "order 91234567, mobile 91234568": 0.75,
    }
    rows = [("c", "s", "t", f"v{i}", value) for i, value in enumerate(values)] + [("c", "s", "t", "v0", None), ("c", "s", "t", "v0", "none")]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    got = {r.column_name: r for r in near_words_profile(cells, [D.PHONE, D.EMAIL]).collect()}
    assert [got[f"v{i}"].max_score for i in range(len(values))] == list(values.values())
    assert got["v0"].score == 0.375 and (got["v0"].hit_count, got["v0"].backed_count) == (1, 1) and got["v2"].backed_count == 0
    assert near_words_profile(cells.limit(0), [D.PHONE]).count() == 0


def test_without_a_boost_it_is_the_full_profile(spark, odd):
    plain = jobs.pii_profile_full_scan(spark, odd)
    columns = plain.columns
    assert rows_of(jobs.pii_profile_near_words(spark, odd, boost="0").select(columns)) == rows_of(plain)
    raised = {tuple(r[:5]): r for r in jobs.pii_profile_near_words(spark, odd).collect()}
    before = {tuple(r[:5]): r for r in plain.collect()}
    assert raised.keys() == before.keys() and all(raised[k].score >= before[k].score for k in before)
    assert any(r.backed_count for r in raised.values()) and all(r.backed_count <= r.hit_count for r in raised.values())
