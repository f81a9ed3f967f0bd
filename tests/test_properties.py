"""Properties over generated texts: offsets, presence against spans, partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from piilens.operators import detectors as D
from piilens.plans import profiles as P
from piilens.sources.catalog import TableRef
from piilens.sources.cells import melt_strings

# Made-up fragments for the test: contact details, numbers, emoji and other scripts.
FRAGMENTS = [
    "ann@example.com", "+1 (202) 555-0143", "91234567", "4111 1111 1111 1111", "192.0.2.17", "2001:db8::1",
    "http://a.example.com/x?y=1", "2024-02-29", "31/12/2024", "1 Jan 2024", "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa",
    "AB1234563", "Acme Labs", "😀", "客戶", "é", " ", ", ", ".", "-", "x", "7", "_", "(", ")",
]
texts = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1, max_size=40)
RECOGNIZERS = list(D.PATTERN_RECOGNIZERS) + [D.DenyListRecognizer((("PERSON", "acme labs"),))]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=texts)
def test_spans_select_text_and_agree_with_presence(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    cols = []
    for i, r in enumerate(RECOGNIZERS):
        cols.append(r.spans(F.col("t")).alias(f"s{i}"))
        cols.append(F.array(*[e.present for e in r.entries(F.col("t"))]).alias(f"p{i}"))
    for row in df.select("t", *cols).collect():
        text = row["t"]
        for i, r in enumerate(RECOGNIZERS):
            spans = row[f"s{i}"]
            for s in spans:
                assert text[s["start"] : s["end"]] == s["text"], (r.name, text)
            types = {s["entity_type"] for s in spans}
            for e, present in zip(r.entity_types, row[f"p{i}"]):
                assert present == (e in types), (r.name, text)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=texts, parts=st.integers(min_value=1, max_value=7))
def test_profile_does_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, v[::-1]) for v in values], "a string, b string")
    ref = TableRef("local", "t", "t", "spark_catalog")
    one = {tuple(r) for r in P.profile(melt_strings(df.coalesce(1), ref), RECOGNIZERS).collect()}
    many = {tuple(r) for r in P.profile(melt_strings(df.repartition(parts), ref), RECOGNIZERS).collect()}
    weighted = {tuple(r) for r in P.profile(melt_strings(df, ref), RECOGNIZERS, distinct=True).collect()}
    assert one == many == weighted
    for r in one:
        assert 0 < r[5] <= r[6] + 1e-12 <= 1 + 1e-12
