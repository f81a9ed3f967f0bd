"""Redacted copies of tables: which characters go, and what stays. All contacts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from piilens import jobs
from piilens.operators import detectors as D
from piilens.operators.ner import NameListFactory
from piilens.plans.redaction import redacted, replaced, stretches
from piilens.sources import cells as C

from helpers import rows_of

NAMES = NameListFactory((("Ann Lee", "PER", 0.9), ("Acme", "ORG", 0.9)))
LISTED = D.DenyListRecognizer((("ORGANIZATION", "lee"),))
ALL = [*D.PATTERN_RECOGNIZERS, LISTED]


def test_stretches_are_what_overlapping_spans_cover():
    pick = random.Random(4)
    for _ in range(500):
        spans = [(s := pick.randrange(30), s + pick.randrange(5), pick.choice([40, 60, 100]), pick.choice("ABC")) for _ in range(pick.randrange(8))]
        groups: list[list[tuple]] = []
        for span in [s for s in spans if s[1] > s[0]]:
            met = [g for g in groups if any(a[0] < span[1] and span[0] < a[1] for a in g)]
            groups = [g for g in groups if g not in met] + [[span, *(a for g in met for a in g)]]
        want = sorted((min(a[0] for a in g), max(a[1] for a in g), min((-a[2], a[0] - a[1], a[3]) for a in g)[2]) for g in groups)
        assert list(stretches(spans)) == want
    assert replaced("a bcd e", [(2, 4, 40, "X"), (3, 5, 60, "Y")]) == "a <Y> e"


def test_strings_at_every_depth(spark):
    phone, mail = "+852 9123 4567", "ann@example.com"
    schema = "id int, `a.b` string, tags array<string>, place struct<line:string,ids:array<struct<who:string,n:int>>>, extra map<string,string>, changed string"
    rows = [
        (1, f"Mail {mail} or {phone}", [mail, None, "x", ""], (f"😀 {phone}!", [(mail, 1), (None, 2)]), {mail: mail, "k": None}, "Ann Lee, Acme"),
        (1, f"Mail {mail} or {phone}", [], None, {}, "  "),
        (2, None, None, (None, None), None, ""),
    ]
    df = spark.createDataFrame(rows, schema)
    out = redacted(df, ALL, NAMES)
    e, p = "<EMAIL_ADDRESS>", "<PHONE_NUMBER>"
    assert out.columns == df.columns and [f.dataType.simpleString() for f in out.schema] == [f.dataType.simpleString() for f in df.schema]
    got = sorted(out.collect(), key=lambda r: (r.id, r.place is None))
    assert got[0] == (1, f"Mail {e} or {p}", [e, None, "x", ""], (f"😀 {p}!", [(e, 1), (None, 2)]), {mail: e, "k": None}, "<ORGANIZATION>, Acme")
    assert got[1] == (1, f"Mail {e} or {p}", [], None, {}, "  ") and got[2] == rows[2]
    numbers = spark.range(3)
    assert redacted(numbers, ALL, NAMES) is numbers and redacted(df.limit(0), ALL).count() == 0


class Failing:
    def __call__(self):
        return lambda texts: 1 / 0


def test_a_failing_tagger_stops_the_copy(spark):
    with pytest.raises(Exception, match="could not be scanned"):
        redacted(spark.createDataFrame([("text",)], "t string"), ALL, Failing()).collect()


def test_copies_of_the_tables(spark, odd):
    before = rows_of(spark.read.parquet(f"{odd}/member_profiles.parquet").select("email", "remarks"))
    cells = jobs.redact_tables(spark, odd)
    counts = lambda c: rows_of(c.groupBy(*C.KEY).agg(C.F.count("*"), C.F.count("string_value"), C.F.count_if(C.F.length("string_value") == 0)))
    source = jobs.unpivot_strings(spark, odd)
    assert counts(cells) == counts(source)
    assert rows_of(spark.read.parquet(f"{odd}/member_profiles.parquet").select("email", "remarks")) == before
    found = {(tuple(r[k] for k in C.KEY), r.value_hash) for r in jobs.detect_spans_values(spark, odd).collect()}
    clean = lambda c: rows_of(c.withColumn("h", C.F.sha2("string_value", 256)).select(C.F.struct(*C.KEY), "h").where("h is not null"))
    want, got = clean(source), clean(cells)
    unchanged = {k: n for k, n in want.items() if k not in found}
    assert unchanged and all(got[k] >= n for k, n in unchanged.items()) and not any(k in got for k in want if k in found)
    copy = spark.table("piilens_redacted.crm_silver__datamart_snapshot")
    assert copy.count() == spark.read.parquet(f"{odd}/datamart_snapshot.parquet").count()
    assert copy.where("exists(tags, t -> t like '%@%.%') or postal_address.line1 like '%@%.%'").isEmpty()
