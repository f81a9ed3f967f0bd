"""The whole scoring pipeline on a small golden table, and the review band's edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from piilens.operators import detectors as D
from piilens.operators.scoring import entity_aggregates, in_review_band
from piilens.plans import profiles as P
from piilens.sources.catalog import TableRef
from piilens.sources.cells import melt_strings


def contacts(spark):
    rows = [
        (1, "ann@example.com", "mail ann@example.com or bo@example.org", "Acme Labs", None),
        (2, "bo@example.org", "call +1 (202) 555-0143", "Nordwind", None),
        (3, None, "no contact", "Acme Labs", None),
        (4, "cy@example.net", "", "Acme Labsy", None),
    ]
    df = spark.createDataFrame(rows, "id int, email string, note string, brand string, unused string")
    return melt_strings(df, TableRef("local", "test", "contacts", "spark_catalog"))


def test_golden_profile(spark):
    recs = [D.EMAIL, D.PHONE, D.DenyListRecognizer((("PERSON", "acme labs"),))]
    got = {
        (r["column_name"], r["entity_type"]): (round(r["score"], 6), r["max_score"])
        for r in P.profile(contacts(spark), recs, text_mode="value").collect()
    }
    assert got == {
        ("brand", "PERSON"): (0.5, 1.0),
        ("email", "EMAIL_ADDRESS"): (1.0, 1.0),
        ("note", "EMAIL_ADDRESS"): (0.25, 1.0),
        ("note", "PHONE_NUMBER"): (0.1, 0.4),
    }


def test_golden_review_band(spark):
    recs = [D.EMAIL, D.PHONE, D.DenyListRecognizer((("PERSON", "acme labs"),))]
    got = {(r["column_name"], r["entity_type"]) for r in P.review(contacts(spark), recs, text_mode="value").collect()}
    assert got == {("brand", "PERSON"), ("note", "EMAIL_ADDRESS")}


def test_band_edges_are_strict_and_exact(spark):
    cases = [("0.10", "1.00", False, False), ("0.11", "0.51", True, True), ("0.30", "0.50", False, False),
             ("0.80", "1.00", False, True), ("0.85", "0.85", False, False)]
    rows = [(Decimal(s) * 100, Decimal(m), 100, lo, hi) for s, m, lo, hi in cases]
    df = spark.createDataFrame(rows, "sum_dec decimal(13,2), max_dec decimal(3,2), sampled_rows_count long, in08 boolean, in085 boolean")
    out = df.select("in08", "in085", in_review_band(hi="0.8").alias("a"), in_review_band(hi="0.85").alias("b")).collect()
    for r in out:
        assert (r["a"], r["b"]) == (r["in08"], r["in085"])


def test_eight_of_ten_is_on_the_bound(spark):
    rows = [("x",)] * 8 + [("y",)] * 2
    df = spark.createDataFrame(rows, "c string")
    cells = melt_strings(df, TableRef("local", "t", "t", "spark_catalog"))
    rec = D.PatternRecognizer("x", "X", "1.00", "^x$")
    assert P.review(cells, [rec], text_mode="value").count() == 0
    assert P.profile(cells, [rec], text_mode="value").first()["score"] == 0.8


def test_weighted_and_unweighted_aggregates_agree(spark):
    cells = contacts(spark)
    recs = [D.EMAIL, D.PHONE]
    scored = P.score_cells(cells, recs, text_mode="value")
    plain = {tuple(r[:5]) + (r["sum_dec"], r["sampled_rows_count"]) for r in entity_aggregates(scored).collect()}
    weighted = scored.groupBy("table_catalog", "table_schema", "table_name", "column_name", "string_value", "results").agg(F.count(F.lit(1)).alias("w"))
    heavy = {tuple(r[:5]) + (r["sum_dec"], r["sampled_rows_count"]) for r in entity_aggregates(weighted, weight="w").collect()}
    assert plain == heavy


def test_context_boost_raises_phone_in_mobile_column(spark):
    df = spark.createDataFrame([("91234567",), ("none",)], "mobile string")
    cells = melt_strings(df, TableRef("local", "t", "member_profiles", "spark_catalog"))
    boosted = P.profile(cells, [D.PHONE], boost="0.35").first()
    assert boosted["max_score"] == 0.75
    assert P.profile(cells, [D.PHONE]).first()["max_score"] == 0.4


def test_threshold_keeps_a_score_on_it(spark):
    df = spark.createDataFrame([("91234567",)], "v string")
    cells = melt_strings(df, TableRef("local", "t", "t", "spark_catalog"))
    assert P.profile(cells, [D.PHONE], threshold="0.4").count() == 1
    assert P.profile(cells, [D.PHONE], threshold="0.41").count() == 0
