"""Each built-in recognizer accepts and rejects its fixture values; spans select their text."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from piilens.functions.checks import base58check
from piilens.functions.spans import MARK
from piilens.operators import detectors as D

CASES = [
    (D.EMAIL, ["ann@example.com", "  Ann@Example.COM  "], ["ann@example"]),
    (D.PHONE, ["+1 (202) 555-0143", "91234567", "+852 5836 3598"], ["555-01", "4000 0012 3456 7899", "2024-02-29"]),
    (D.CREDIT_CARD, ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"], ["4111 1111 1111 1112", "4000 00** **** 7100", "4111 1111-1111 1111"]),
    (D.IP_ADDRESS, ["192.0.2.17", "2001:db8::1", "::ffff:192.0.2.1", "1:2:3:4:5:6:7:8"], ["192.0.2.300", "1.2.3.4.5", "999.1.1.1"]),
    (D.URL, ["http://a.example.com/x?y=1", "see HTTPS://b.example.org."], ["http://", "http://localhost"]),
    (D.DATE_TIME, ["2024-02-29", "31/12/2024", "12/31/2024", "1 Jan 2024", "29 FEB 2024"], ["2024-02-30", "1987-02-30", "13/13/2024", "0999-01-01", "20240229"]),
    (D.CRYPTO, ["1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa", "3J98t1WpEZ73CNmQviecrnyiWrnqRhWNLy"], ["1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNb", "x1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"]),
    (D.MEDICAL_LICENSE, ["AB1234563"], ["AB1234564", "ab1234563", "XAB1234563"]),
]


@pytest.mark.parametrize("rec,accept,reject", CASES, ids=[c[0].name for c in CASES])
def test_accepts_and_rejects(spark, rec, accept, reject):
    rows = [(v, True) for v in accept] + [(v, False) for v in reject] + [(None, False)]
    df = spark.createDataFrame(rows, "v string, want boolean")
    got = df.select("v", "want", rec.present(F.col("v")).alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"], (rec.name, r["v"])


def test_matches_are_whole_and_as_written(spark):
    df = spark.createDataFrame([("call +1 (202) 555-0143 or 91234567; mail A.B@Example.com.",)], "v string")
    r = df.select(D.PHONE.matches(F.col("v")).alias("p"), D.EMAIL.matches(F.col("v")).alias("e")).first()
    assert r["p"] == ["+1 (202) 555-0143", "91234567"]
    assert r["e"] == ["A.B@Example.com"]


def test_url_leaves_out_one_final_punctuation(spark):
    df = spark.createDataFrame([("go to http://x.example.com/a). now http://y.example.com/p?q=1,",)], "v string")
    assert df.select(D.URL.matches(F.col("v"))).first()[0] == ["http://x.example.com/a)", "http://y.example.com/p?q=1"]


def test_spans_select_their_text_and_count_code_points(spark):
    # Made-up text for the test, with an emoji and Chinese characters before the hits.
    text = "😀 客戶 ann@example.com, 192.0.2.17 and ann@example.com again"
    df = spark.createDataFrame([(text,)], "t string")
    spans = df.select(F.concat(D.EMAIL.spans(F.col("t")), D.IP_ADDRESS.spans(F.col("t"))).alias("s")).first()["s"]
    assert len(spans) == 3
    for s in spans:
        assert text[s["start"] : s["end"]] == s["text"]


def _base58check_py(s: str) -> bool:
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    n = 0
    for ch in s:
        n = n * 58 + alphabet.index(ch)
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    raw = b"\0" * (len(s) - len(s.lstrip("1"))) + body
    if len(raw) != 25:
        return False
    return hashlib.sha256(hashlib.sha256(raw[:21]).digest()).digest()[:4] == raw[21:]


def test_native_base58check_agrees_with_python(spark):
    good = "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    values = [good, "3J98t1WpEZ73CNmQviecrnyiWrnqRhWNLy", "11" + good[1:], good[:-1]]
    values += [good[:-1] + c for c in alphabet[:20]] + [good[:10] + c + good[11:] for c in alphabet[30:40]]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", base58check(F.col("v")).alias("ok")).collect()}
    assert got == {v: _base58check_py(v) for v in values}


def test_deny_list_whole_tokens_without_case(spark):
    rec = D.DenyListRecognizer((("PERSON", "acme labs"),))
    df = spark.createDataFrame([("ACME LABS rocks",), ("Acme Labsy",), ("x_acme labs",), ("acme labs acme labs",)], "v string")
    got = [r[0] for r in df.select(F.size(rec.spans(F.col("v")))).collect()]
    assert got == [1, 0, 0, 2]


def test_custom_identity_card_check(spark):
    from piilens.plans.custom import identity_card_recognizer

    rec = identity_card_recognizer()
    # Made-up identity numbers for the test; the first has a correct check character.
    df = spark.createDataFrame([("A123456(3)", True), ("A123456(4)", False), ("XA123456(3)", False), ("id A123456(3).", True)], "v string, want boolean")
    for r in df.select("v", "want", rec.present(F.col("v")).alias("got")).collect():
        assert r["got"] == r["want"], r["v"]


def test_deny_list_presence_counts_and_spans_agree(spark, sf0001):
    from piilens import jobs
    from piilens.plans.profiles import deny_list

    jobs.mount_crm(spark, sf0001)
    listed = deny_list(jobs.config_table(spark, "deny_terms"))
    bodies = [r[0] for r in jobs.crm_table(spark, "service_tickets").select("body").collect()]
    # Made-up terms and texts for the test, with letters that have several forms or change length.
    more = D.DenyListRecognizer((("A", "οδοσ"), ("B", "straße"), ("C", "istanbul"), ("D", "élan vital"), ("A", "ŉx"), ("B", "µm")))
    texts = ["οδος", "ΟΔΟΣ 5", "STRASSE", "Straße", "STRAẞE", "İstanbul", "ıstanbul", "ÉLAN VITAL", "ŉX", "Μm", "x_istanbul", None, ""]
    filler = tuple(("Z", f"filler{i}") for i in range(300))
    longer = D.DenyListRecognizer(more.terms + filler)
    for rec, values in ((listed, bodies), (more, texts), (longer, texts)):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        columns = [rec.present(F.col("v"), et).alias(et) for et in rec.entity_types]
        for row in df.select("v", rec.spans(F.col("v")).alias("s"), rec.term_counts(F.col("v")).alias("n"), *columns).collect():
            types = {s["entity_type"] for s in row["s"] or []}
            assert types == {et for et in rec.entity_types if row[et]}, row["v"]
            assert sum(n["occurrences"] for n in row["n"] or []) == len(row["s"] or [])
    assert spark.createDataFrame([("οδος",)], "v string").select(F.size(longer.spans(F.col("v")))).first()[0] == 1


def test_card_numbers_beside_other_numbers(spark):
    # Test card numbers as published by card networks, among made-up numbers.
    cases = {
        "4111 1111 1111 1111 12/27": ["4111 1111 1111 1111"],
        "4111 1111 1111 1111 2024": ["4111 1111 1111 1111"],
        "2 4111 1111 1111 1111": ["4111 1111 1111 1111"],
        "2-4111 1111 1111 1111 12a": ["4111 1111 1111 1111"],
        "4111111111111111 4111-1111-1111-1111": ["4111111111111111", "4111-1111-1111-1111"],
        "x4111111111111111": [],
    }
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    for r in df.select("v", D.CREDIT_CARD.matches(F.col("v")).alias("m"), D.CREDIT_CARD.spans(F.col("v")).alias("s")).collect():
        assert r["m"] == cases[r["v"]] == [s["text"] for s in r["s"]], r["v"]
        assert all(r["v"][s["start"] : s["end"]] == s["text"] for s in r["s"])


def test_texts_are_cut_at_matches_whatever_they_hold(spark):
    text = f"\U0001F600 192.0.2.1{MARK} and 192.0.2.22 {MARK}"
    for value in [text, text.replace(MARK, ";")]:
        row = spark.createDataFrame([(value,)], "text string").select(D.IP_ADDRESS.spans(F.col("text")).alias("s")).first()
        assert [(s["start"], s["end"], s["text"]) for s in row["s"]] == [(2, 11, "192.0.2.1"), (17, 27, "192.0.2.22")]


def test_shortest_matches_are_long_enough_to_be_searched_for(spark):
    for rec, text in [(D.PHONE, "91234567"), (D.CREDIT_CARD, "4222222222222"), (D.DATE_TIME, "1 Jan 2024"), (D.MEDICAL_LICENSE, "AB1234563")]:
        row = spark.createDataFrame([(text,)], "text string").select(rec.present(F.col("text")), F.size(rec.spans(F.col("text")))).first()
        assert tuple(row) == (True, 1) and len(text) == rec.shortest


def test_each_detector_searches_a_text_once_for_its_score(spark):
    texts = spark.createDataFrame([("see http://a.test",), ("nothing",), (None,)], "text string")
    found = texts.select(D.cell_results(F.col("text"), [D.URL]).alias("r"))
    assert found._jdf.queryExecution().analyzed().toString().count("://[") == 1
    assert [[tuple(x) for x in row["r"]] for row in found.collect()] == [[("URL", Decimal("0.60"))], [], []]


def test_wallet_numbers_are_computed_once_per_candidate(spark):
    texts = spark.createDataFrame([("1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa",), ("1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNb",)], "text string")
    checked = texts.select(base58check(F.col("text")).alias("valid"))
    assert checked._jdf.queryExecution().analyzed().toString().count("aggregate(") == 1
    assert [row[0] for row in checked.collect()] == [True, False]
