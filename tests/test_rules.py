"""Custom rules: validity, their examples in both modes, and scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from piilens import jobs
from piilens.operators import rules as R
from piilens.sources.catalog import TableRef
from piilens.sources.cells import melt_strings

RULES = [
    ("BRAND_NAME", r"(\b[A-Z]+[A-Za-z\s]+\b)", ["Acme Labs", "NORDWIND", "DAILY CARE"], ["40213 - Acme Labs"], True),
    ("CATEGORY_CODE", r"\b\d{3}\b", ["204", "871"], ["20", "8712", "wxyz"], True),
    ("FIVE_DIGITS", r"^\d{5}$", ["90210", "9021"], [], False),
    ("BROKEN", r"([A-Z]+", ["ABC"], [], True),
]


def rules_df(spark):
    return spark.createDataFrame(
        [(n, n, d, m, nm, e) for n, d, m, nm, e in RULES],
        "rule_name string, description string, definition string, match_example array<string>, nomatch_example array<string>, enabled boolean",
    )


def test_definition_check_quarantines_broken(spark):
    got = {r["rule_name"]: (r["valid"], r["error"] is None) for r in R.definition_check(rules_df(spark)).collect()}
    assert got["BROKEN"] == (False, False)
    assert all(v == (True, True) for k, v in got.items() if k != "BROKEN")


def test_examples_in_both_modes(spark):
    got = {(r["rule_name"], r["mode"]): (r["examples"], r["disagreements"]) for r in R.rule_examples(rules_df(spark)).collect()}
    assert got[("BRAND_NAME", "search")] == (4, 1)
    assert got[("BRAND_NAME", "full")] == (4, 0)
    assert got[("CATEGORY_CODE", "search")] == (5, 0)
    assert got[("FIVE_DIGITS", "search")] == (2, 1)
    assert ("BROKEN", "search") not in got


def test_unicode_word_boundary(spark):
    df = spark.createDataFrame([("é777",), ("category 204.",), ("2045",), (None,)], "v string")
    cells = melt_strings(df, TableRef("local", "t", "t", "spark_catalog"))
    r = R.rule_scan(cells, [("CATEGORY_CODE", r"\b\d{3}\b")]).first()
    assert (r["match_count"], r["value_count"]) == (1, 3)


def test_scan_skips_invalid_and_disabled(spark, sf0001, caplog):
    jobs.mount_crm(spark, sf0001)
    with caplog.at_level("WARNING"):
        names = {n for n, _ in R.enabled_valid_rules(jobs.config_table(spark, "detection_rules"))}
    assert "BROKEN_RULE" in caplog.text
    assert "BROKEN_RULE" not in names and "POSTCODE" not in names and "STORE_CODE" in names
    out = jobs.rule_scan(spark, sf0001)
    assert out.where(F.col("match_count") > F.col("value_count")).count() == 0


def test_boundaries_are_spelled_out_outside_classes_and_quotes():
    out = R.portable_boundaries(r"\bA[\b]\\b\Q\b\E\B")
    assert out.startswith(R.WORD_BOUNDARY) and out.endswith(R.NOT_WORD_BOUNDARY)
    assert r"[\b]" in out and r"\\b" in out and r"\Q\b\E" in out


def test_rules_are_judged_by_the_engine_that_runs_them(spark):
    rows = [("NAMED", r"(?P<x>a)", False), ("QUOTE", r"(\Qab\E", False), ("OPEN_QUOTE", r"a\Qb", False), ("HEX", r"\x{4e00}", True), ("NONE", None, False)]
    rules = spark.createDataFrame([(n, d, True) for n, d, _ in rows], "rule_name string, definition string, enabled boolean")
    assert {r["rule_name"]: r["valid"] for r in R.definition_check(rules).collect()} == {n: ok for n, _, ok in rows}
    cells = melt_strings(spark.createDataFrame([("x\u4e00",)], "v string"), TableRef("local", "t", "t", "spark_catalog"))
    assert [r["rule_name"] for r in R.rule_scan(cells, R.enabled_valid_rules(rules)).collect()] == ["HEX"]
