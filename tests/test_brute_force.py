"""Spark jobs against straightforward Python scans of the same tables."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from piilens import jobs

CRM = ["member_profiles", "txn_lines", "datamart_snapshot", "service_tickets", "web_requests"]


def word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat[0] == "L" or cat == "Nd"


def cells(folder: str):
    for t in CRM:
        table = pq.read_table(Path(folder) / f"{t}.parquet")
        for field in table.schema:
            if str(field.type) == "string":
                for v in table.column(field.name).to_pylist():
                    yield t, field.name, v


def test_name_list_spans(spark, sf001):
    terms = pq.read_table(Path(sf001) / "ner_terms.parquet").to_pylist()
    listed = [(r["term"].strip(), r["label"], r["score"]) for r in terms if r["language"] == "en" and r["term"].strip()]
    tickets = pq.read_table(Path(sf001) / "service_tickets.parquet", columns=["ticket_id", "body"]).to_pylist()
    want = Counter()
    for t in tickets:
        body = t["body"]
        if not body:
            continue
        for term, label, score in listed:
            at = body.find(term)
            while at >= 0:
                end = at + len(term)
                if not (at > 0 and word(body[at - 1])) and not (end < len(body) and word(body[end])):
                    want[(t["ticket_id"], label, at, end, round(score, 9))] += 1
                at = body.find(term, at + 1)
    got = Counter((r[0], r[1], r[2], r[3], round(r[4], 9)) for r in jobs.ner_gazetteer_spans(spark, sf001).collect())
    assert got == want and want


def test_deny_terms(spark, sf001):
    rows = pq.read_table(Path(sf001) / "deny_terms.parquet").to_pylist()
    terms = {(r["entity_type"], r["term"].strip().lower()) for r in rows if r["term"].strip()}
    want = Counter()
    occ = Counter()
    for t, c, v in cells(sf001):
        if v is None:
            continue
        low = v.lower()
        for et, term in terms:
            n, at = 0, low.find(term)
            while at >= 0:
                end = at + len(term)
                if not (at > 0 and (word(low[at - 1]) or low[at - 1] == "_")) and not (end < len(low) and (word(low[end]) or low[end] == "_")):
                    n += 1
                    at = low.find(term, end)
                else:
                    at = low.find(term, at + 1)
            if n:
                want[(t, c, et, term)] += 1
                occ[(t, c, et, term)] += n
    got = {(r["table_name"], r["column_name"], r["entity_type"], r["term"]): (r["cell_count"], r["occurrences"]) for r in jobs.deny_list_scan(spark, sf001).collect()}
    assert got == {k: (want[k], occ[k]) for k in want}


def _report(found):
    cell_count, occurrences = Counter(), Counter()
    for (t, c), matches in found:
        for m in set(matches):
            cell_count[(t, c, m)] += 1
        for m in matches:
            occurrences[(t, c, m)] += 1
    return {k: (cell_count[k], occurrences[k]) for k in cell_count}


def _spark_report(df):
    return {(r["table_name"], r["column_name"], r["match"]): (r["cell_count"], r["occurrences"]) for r in df.collect()}


def _bounded(value: str, start: int, end: int) -> bool:
    return not (start > 0 and word(value[start - 1])) and not (end < len(value) and word(value[end]))


def test_medical_licences(spark, sf001):
    shape = re.compile(r"[A-Z]{2}[0-9]{7}")
    found = []
    for t, c, v in cells(sf001):
        if v is None:
            continue
        ms = []
        for m in shape.finditer(v):
            if _bounded(v, m.start(), m.end()):
                d = [int(x) for x in m.group()[2:]]
                if (d[0] + d[2] + d[4] + 2 * (d[1] + d[3] + d[5])) % 10 == d[6]:
                    ms.append(m.group())
        if ms:
            found.append(((t, c), ms))
    assert _spark_report(jobs.detect_medical_license(spark, sf001)) == _report(found)


def _b58(s: str) -> bool:
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    n = 0
    for ch in s:
        n = n * 58 + alphabet.index(ch)
    raw = b"\0" * (len(s) - len(s.lstrip("1"))) + (n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b"")
    return len(raw) == 25 and hashlib.sha256(hashlib.sha256(raw[:21]).digest()).digest()[:4] == raw[21:]


def test_wallet_addresses(spark, sf001):
    run = re.compile(r"[1-9A-HJ-NP-Za-km-z]+")
    found = []
    for t, c, v in cells(sf001):
        if v is None:
            continue
        ms = []
        for m in run.finditer(v):
            s = m.group()
            # A candidate is a whole run of 26 to 35 Base58 characters starting with 1 or 3.
            if s[0] in "13" and 26 <= len(s) <= 35 and _bounded(v, m.start(), m.end()) and _b58(s):
                ms.append(s)
        if ms:
            found.append(((t, c), ms))
    assert _spark_report(jobs.detect_crypto(spark, sf001)) == _report(found)


def _luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2:
            d = d * 2 - 9 if d > 4 else d * 2
        total += d
    return total % 10 == 0


def test_card_numbers(spark, sf001):
    kinds = [re.compile(r"[0-9]+(?:-[0-9]+)*"), re.compile(r"[0-9]+(?: [0-9]+)*")]
    found = []
    for t, c, v in cells(sf001):
        ms, i = [], 0
        while v is not None and i < len(v):
            best = i
            if v[i] in "0123456789" and (i == 0 or not word(v[i - 1])):
                for kind in kinds:
                    end = kind.match(v, i).end()
                    while end > best:
                        digits = re.sub(r"[^0-9]", "", v[i:end])
                        if (end == len(v) or not word(v[end])) and 13 <= len(digits) <= 19 and _luhn(digits):
                            best = end
                            break
                        end = max(v.rfind(" ", i, end), v.rfind("-", i, end))
            if best > i:
                ms.append(v[i:best])
            i = max(best, i + 1)
        if ms:
            found.append(((t, c), ms))
    assert _spark_report(jobs.detect_credit_card(spark, sf001)) == _report(found)


def _report_of(folder, finder):
    found = []
    for t, c, v in cells(folder):
        if v:
            ms = finder(v)
            if ms:
                found.append(((t, c), ms))
    return _report(found)


def _scan(v, starts, parse):
    """Leftmost matches without overlap: ``parse(v, i)`` gives a candidate end or None."""
    out, i = [], 0
    while i < len(v):
        end = parse(v, i) if starts(v, i) else None
        if end is None:
            i += 1
            continue
        out.append((i, end))
        i = end
    return out


def _digits(v, i):
    j = i
    while j < len(v) and v[j] in "0123456789":
        j += 1
    return j


def _phone_end(v, i):
    def run(j):
        if j >= len(v) or not v[j].isdigit():
            return None
        j = _digits(v, j)
        while j + 1 < len(v) and v[j] in " -" and v[j + 1] in "0123456789":
            j = _digits(v, j + 1)
        return j

    prefixes = []
    if v[i] == "+":
        k = _digits(v, i + 1)
        if 1 <= k - i - 1 <= 3 and k < len(v) and v[k] == " ":
            prefixes.append(k + 1)
        elif i + 1 < len(v) and v[i + 1].isdigit():
            for n in (3, 2, 1):
                k = i + 1 + n
                if _digits(v, i + 1) >= k and k < len(v) and v[k] == " ":
                    prefixes.append(k + 1)
                    break
    else:
        prefixes.append(i)
    for p in prefixes:
        starts = []
        if p < len(v) and v[p] == "(":
            k = _digits(v, p + 1)
            if k > p + 1 and k + 1 < len(v) and v[k] == ")" and v[k + 1] == " ":
                starts.append(k + 2)
        starts.append(p)
        for s in starts:
            e = run(s)
            if e is not None and not (e < len(v) and (word(v[e]) or v[e] in "+-")):
                return e
    return None


def test_phone_numbers(spark, sf0001):
    def finder(v):
        starts = lambda s, i: s[i] in "+(0123456789" and not (i > 0 and (word(s[i - 1]) or s[i - 1] in "+-"))
        ms = []
        for a, b in _scan(v, starts, _phone_end):
            m = v[a:b]
            n = sum(ch.isdigit() for ch in m)
            if 8 <= n <= 15 and not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", m):
                ms.append(m)
        return ms

    assert _spark_report(jobs.detect_phone(spark, sf0001)) == _report_of(sf0001, finder)


def _valid_date(y, m, d):
    import datetime

    try:
        return 1000 <= y <= 9999 and datetime.date(y, m, d) is not None
    except ValueError:
        return False


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def test_dates(spark, sf0001):
    iso = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
    slash = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
    named = re.compile(r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})")

    def end(v, i):
        for shape in (iso, slash, named):
            m = shape.match(v, i)
            if m and (shape is not named or m.group(2).lower() in MONTHS):
                if not (m.end() < len(v) and word(v[m.end()])):
                    return m.end()
        return None

    def finder(v):
        starts = lambda s, i: s[i].isdigit() and not (i > 0 and word(s[i - 1]))
        ms = []
        for a, b in _scan(v, starts, end):
            s = v[a:b]
            if "-" in s:
                ok = _valid_date(int(s[:4]), int(s[5:7]), int(s[8:10]))
            elif "/" in s:
                ok = _valid_date(int(s[6:]), int(s[3:5]), int(s[:2])) or _valid_date(int(s[6:]), int(s[:2]), int(s[3:5]))
            else:
                d, mon, y = s.split(" ")
                ok = _valid_date(int(y), MONTHS.index(mon.lower()) + 1, int(d))
            if ok:
                ms.append(s)
        return ms

    assert _spark_report(jobs.detect_date(spark, sf0001)) == _report_of(sf0001, finder)


def _ipv4(s):
    parts = s.split(".")
    return len(parts) == 4 and all(1 <= len(p) <= 3 and p.isdigit() and int(p) <= 255 for p in parts)


def _ipv6(s):
    import ipaddress

    if s == "::" or "." in s and not _ipv4(s.rsplit(":", 1)[-1]):
        return False
    tail = s.rsplit(":", 1)[-1]
    probe = s if "." not in s else s[: -len(tail)] + "0:0"
    try:
        ipaddress.IPv6Address(probe)
    except ValueError:
        return False
    return all(len(g) <= 4 for g in probe.split(":"))


HEX = set("0123456789abcdefABCDEF")


def test_ip_addresses(spark, sf0001):
    def end(v, i):
        for j in range(min(len(v), i + 45), i, -1):
            s = v[i:j]
            nxt = v[j] if j < len(v) else ""
            dot_digit = nxt == "." and j + 1 < len(v) and v[j + 1].isdigit()
            if ":" in s:
                prev = v[i - 1] if i > 0 else ""
                if prev and (word(prev) or prev == ":"):
                    continue
                if _ipv6(s) and not (nxt and (word(nxt) or nxt == ":")) and not dot_digit:
                    return j
            elif _ipv4(s):
                prev_dot_digit = i > 1 and v[i - 1] == "." and v[i - 2].isdigit()
                if not (i > 0 and word(v[i - 1])) and not prev_dot_digit and not (nxt and word(nxt)) and not dot_digit:
                    return j
        return None

    def finder(v):
        starts = lambda s, i: s[i] in HEX or s[i] == ":"
        return [v[a:b] for a, b in _scan(v, starts, end)]

    assert _spark_report(jobs.detect_ip(spark, sf0001)) == _report_of(sf0001, finder)
