"""Recognizers: detectors of personal data written as Spark expressions.

A recognizer turns a text ``Column`` into

* ``entries(text)``: for each entity type it gives, a score and a presence
  test, which is all a profile needs (no offsets are computed), and
* ``spans(text)``: ``array<struct<entity_type, start, end, score, text>>`` with
  0-based code-point offsets, for span listings.

Pattern recognizers find candidates with one Java regular expression and keep
those that pass a native validator; matches are taken left to right without
overlap, each as long as possible. Scores are ``decimal(3,2)`` so that sums
and band edges compare exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.functions import checks
from piilens.functions.spans import SPAN_TYPE, bound, match_spans


def match_spans_type():
    return SPAN_TYPE

SCORE_TYPE = T.DecimalType(3, 2)
ENTITY_SPAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("entity_type", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", SCORE_TYPE),
            T.StructField("text", T.StringType()),
        ]
    )
)

# Letters of any script and decimal digits: what a match may not touch.
WORD = r"\p{L}\p{Nd}"


def score_lit(value: str | float | Decimal) -> Column:
    return F.lit(Decimal(str(value))).cast(SCORE_TYPE)


@dataclass(frozen=True)
class Entry:
    """One entity type a recognizer can give a cell: its score and presence test."""

    entity_type: str
    score: Column
    present: Column


class Recognizer:
    """Base class; subclasses give ``name``, ``entity_types``, ``entries`` and ``spans``."""

    def entries(self, text: Column) -> list[Entry]:
        raise NotImplementedError

    def spans(self, text: Column) -> Column:
        raise NotImplementedError

    def error(self, text: Column) -> Column | None:
        """Why a text could not be analysed, null if it was; ``None`` for a detector that cannot fail."""
        return None


def entries_from_spans(spans: Column, entity_types: Sequence[str]) -> list[Entry]:
    """Presence and best score per type, derived from a span array."""
    out = []
    for et in entity_types:
        typed = F.filter(spans, lambda s: s["entity_type"] == F.lit(et))
        best = F.array_max(F.transform(typed, lambda s: s["score"]))
        out.append(Entry(et, best, F.coalesce(F.size(typed) > 0, F.lit(False))))
    return out


@dataclass(frozen=True)
class PatternRecognizer(Recognizer):
    """Candidates of one regex, kept when ``validator`` holds; one entity type, one score."""

    name: str
    entity_type: str
    score: str
    pattern: str
    validator: Callable[[Column], Column] | None = field(default=None, compare=False)
    guard: str | None = None  # a substring every match contains, tested before the regex
    # Finds the real matches, as spans, inside each candidate of the regex.
    inside: Callable[[Column], Column] | None = field(default=None, compare=False)
    shortest: int = 1  # no match has fewer characters, so shorter texts are not searched

    @property
    def entity_types(self) -> tuple[str, ...]:
        return (self.entity_type,)

    def _guarded(self, text: Column, value: Column, otherwise: Column) -> Column:
        possible = [F.length(text) >= self.shortest] if self.shortest > 1 else []
        if self.guard is not None:
            possible.append(F.instr(text, self.guard) > 0)
        return F.when(reduce(and_, possible), value).otherwise(otherwise) if possible else value

    def matches(self, text: Column) -> Column:
        """Valid matches, left to right, as written."""
        found = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        found = found if self.validator is None else F.filter(found, self.validator)
        if self.inside is not None:
            found = F.flatten(F.transform(found, lambda m: F.transform(self.inside(m), lambda s: s["text"])))
        return self._guarded(text, found, F.when(text.isNotNull(), F.array().cast("array<string>")))

    def present(self, text: Column) -> Column:
        if self.inside is not None:
            found = F.coalesce(F.size(self.matches(text)) > 0, F.lit(False))
        elif self.validator is None:
            found = F.coalesce(text.rlike(self.pattern), F.lit(False))
        else:
            found = F.coalesce(F.exists(F.regexp_extract_all(text, F.lit(self.pattern), 0), self.validator), F.lit(False))
        return self._guarded(text, found, F.lit(False))

    def entries(self, text: Column) -> list[Entry]:
        return [Entry(self.entity_type, score_lit(self.score), self.present(text))]

    def spans(self, text: Column) -> Column:
        found = match_spans(text, self.pattern, self.validator)
        if self.inside is not None:
            found = F.flatten(F.transform(found, lambda m: F.transform(self.inside(m["text"]), lambda s: F.struct(
                (m["start"] + s["start"]).alias("start"), (m["start"] + s["end"]).alias("end"), s["text"].alias("text")
            ))))
        found = self._guarded(text, found, F.when(text.isNotNull(), F.array().cast(match_spans_type())))
        return F.transform(
            found,
            lambda s: F.struct(
                F.lit(self.entity_type).alias("entity_type"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                score_lit(self.score).alias("score"),
                s["text"].alias("text"),
            ),
        )


def java_quote(term: str) -> str:
    """Escape ASCII punctuation so that ``term`` matches literally in a Java regex."""
    return "".join("\\" + ch if (ch.isascii() and not ch.isalnum() and ch != " ") else ch for ch in term)


def trie_alternation(terms: Sequence[str]) -> str:
    """An alternation of ``terms`` shaped as a prefix tree, for presence tests.

    The regex engine then compares one character per tree level instead of
    trying every term at every position. It matches exactly where the plain
    alternation matches, so it suits ``rlike``; it does not fix which term a
    match reports.
    """
    root: dict = {}
    for term in set(terms):
        node = root
        for ch in term:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [java_quote(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        if len(branches) == 1 and not ends:
            return branches[0]
        return "(?:" + "|".join(branches) + ")" + ("?" if ends else "")

    return emit(root)


def first_chars(terms: Sequence[str]) -> str:
    chars = {t[0] for t in terms if t}
    return "".join("\\" + ch if ch in "\\^-[]" else ch for ch in sorted(chars))


# ---------------------------------------------------------------------------
# Built-in pattern recognizers.

# The local part is possessive: '@' is not in its class, so giving characters
# back could never let the '@' match elsewhere. For the same reason a match can
# only start where a run of its letters does, or where the last match ended.
_LOCAL = r"[\w.%+-]"  # ASCII letters, digits and these; faster than when written as ranges
EMAIL_PATTERN = r"(?:(?<!" + _LOCAL + r")|\G)" + _LOCAL + r"++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Every pattern below starts with a one-character lookahead for what a match
# must begin with, so most positions are rejected before the lookbehind runs.
# Digit groups that something else follows directly are no number from any of
# their groups on. They are matched together with that character, so that they
# are read once, and dropped by the validator.
PHONE_PATTERN = (
    r"(?=[+(0-9])(?<![" + WORD + r"+\-])"
    r"(?:(?:\+\d{1,3} )?(?:\(\d+\) )?"
    r"\d++(?:[ -]\d++)*+"
    r"(?![" + WORD + r"+\-])"
    r"|\d++(?:[ -]\d++)*+[" + WORD + r"+\-])"
)

# Runs of free-standing digit groups; card numbers are looked for inside them.
_GROUP = r"\d++(?![" + WORD + r"])"
CARD_PATTERN = r"(?=[0-9])(?<![" + WORD + r"])" + _GROUP + r"(?:[ -]" + _GROUP + r")*+"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = _OCTET + r"(?:\." + _OCTET + r"){3}"
_H = r"[0-9A-Fa-f]{1,4}"


def _ipv6_pattern() -> str:
    forms = [r"(?:" + _H + r":){6}" + _IPV4]
    for left in range(0, 6):
        lhs = "" if left == 0 else _H + r"(?::" + _H + r"){" + str(left - 1) + "}"
        forms.append(lhs + r"::(?:" + _H + r":){0," + str(5 - left) + "}" + _IPV4)
    forms.append(r"(?:" + _H + r":){7}" + _H)
    for left in range(0, 8):
        lhs = "" if left == 0 else _H + r"(?::" + _H + r"){" + str(left - 1) + "}"
        right_max = 7 - left
        if left == 0:
            rhs = _H + r"(?::" + _H + r"){0," + str(right_max - 1) + "}"
        elif right_max == 0:
            rhs = ""
        else:
            rhs = r"(?:" + _H + r"(?::" + _H + r"){0," + str(right_max - 1) + "})?"
        forms.append(lhs + "::" + rhs)
    return r"(?:" + "|".join(forms) + r")"


# Each alternative first looks ahead for the separator it needs, so that the
# many positions that cannot start an address are rejected in one step.
IP_PATTERN = (
    r"(?=[0-9A-Fa-f:])(?:(?=[0-9A-Fa-f]{0,4}:)(?<![" + WORD + r":])" + _ipv6_pattern() + r"(?![" + WORD + r":]|\.\d)"
    r"|(?=\d{1,3}\.\d)(?<![" + WORD + r"]|\d\.)" + _IPV4 + r"(?![" + WORD + r"]|\.\d))"
)

URL_PATTERN = (
    r"(?i:https?)://[" + WORD + r"-]+(?:\.[" + WORD + r"-]+)+(?::\d+)?"
    r"(?:[/?#][^\s\p{Z}<>\"]*?(?=[.,;)]?(?:[\s\p{Z}<>\"]|\z)))?"
)

DATE_PATTERN = (
    r"(?=[0-9])(?<![" + WORD + r"])"
    r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{1,2} (?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) \d{4})"
    r"(?![" + WORD + r"])"
)

CRYPTO_PATTERN = r"(?=[13])(?<![" + WORD + r"])[13][1-9A-HJ-NP-Za-km-z]{25,34}(?![" + WORD + r"])"

MEDICAL_LICENSE_PATTERN = r"(?=[A-Z])(?<![" + WORD + r"])[A-Z]{2}\d{7}(?![" + WORD + r"])"


def _phone_ok(m: Column) -> Column:
    n = F.length(checks.digits_only(m))
    return (F.length(m) >= 8) & n.between(8, 15) & m.rlike("[0-9]$") & ~m.rlike(r"^\d{4}-\d{2}-\d{2}$")


def _card_ok(m: Column) -> Column:
    one_separator = (F.instr(m, " ") == 0) | (F.instr(m, "-") == 0)
    return one_separator & F.length(checks.digits_only(m)).between(13, 19) & checks.luhn(m)


def _cards_inside(run: Column) -> Column:
    """Card numbers among a run's digit groups: leftmost first, each of as many groups as possible."""
    return bound(F.regexp_extract_all(run, F.lit(r"[ -]?\d+"), 0), _cards_of_groups)  # with the separator before each


def _cards_of_groups(groups: Column) -> Column:
    start = F.struct(F.lit(1).alias("at"), F.lit(1).alias("free"), F.lit(0).alias("pos"), F.array().cast(SPAN_TYPE).alias("spans"))

    def step(acc: Column, group: Column) -> Column:
        i = acc["at"]
        begin = acc["pos"] + F.when(i > 1, 1).otherwise(0)
        sizes = F.sequence(F.least(F.lit(19), F.size(groups) - i + 1), F.lit(1), F.lit(-1))
        numbers = F.transform(sizes, lambda n: F.regexp_replace(F.array_join(F.slice(groups, i, n), ""), r"^[ -]", ""))
        card = F.when(i >= acc["free"], F.get(F.filter(numbers, _card_ok), F.lit(0)))
        return bound(card, lambda card: F.struct(
            (i + 1).alias("at"),
            F.when(card.isNull(), acc["free"]).otherwise(i + F.size(F.split(card, "[ -]"))).alias("free"),
            (acc["pos"] + F.length(group)).alias("pos"),
            F.when(card.isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(
                F.struct(begin.cast("int").alias("start"), (begin + F.length(card)).cast("int").alias("end"), card.alias("text"))
            ))).alias("spans"),
        ))

    return F.aggregate(groups, start, step, lambda acc: acc["spans"])


EMAIL = PatternRecognizer("detect_email", "EMAIL_ADDRESS", "1.00", EMAIL_PATTERN, guard="@")
PHONE = PatternRecognizer("detect_phone", "PHONE_NUMBER", "0.40", PHONE_PATTERN, _phone_ok, shortest=8)
CREDIT_CARD = PatternRecognizer("detect_credit_card", "CREDIT_CARD", "1.00", CARD_PATTERN, lambda m: F.length(checks.digits_only(m)) >= 13, inside=_cards_inside, shortest=13)
IP_ADDRESS = PatternRecognizer("detect_ip", "IP_ADDRESS", "0.60", IP_PATTERN)
URL = PatternRecognizer("detect_url", "URL", "0.60", URL_PATTERN, guard="://")
DATE_TIME = PatternRecognizer("detect_date", "DATE_TIME", "0.60", DATE_PATTERN, checks.valid_date_text, shortest=10)
CRYPTO = PatternRecognizer("detect_crypto", "CRYPTO", "1.00", CRYPTO_PATTERN, checks.base58check, shortest=26)
MEDICAL_LICENSE = PatternRecognizer(
    "detect_medical_license", "MEDICAL_LICENSE", "1.00", MEDICAL_LICENSE_PATTERN, checks.medical_license_check, shortest=9
)

PATTERN_RECOGNIZERS: tuple[PatternRecognizer, ...] = (
    EMAIL,
    PHONE,
    CREDIT_CARD,
    IP_ADDRESS,
    URL,
    DATE_TIME,
    CRYPTO,
    MEDICAL_LICENSE,
)

# The four plain patterns of the contact scan: no validators, no boundaries.
CONTACT_PATTERNS: tuple[PatternRecognizer, ...] = (
    PatternRecognizer("email", "EMAIL_ADDRESS", "1.00", EMAIL_PATTERN),
    PatternRecognizer("ip", "IP_ADDRESS", "0.60", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    PatternRecognizer("url", "URL", "0.60", r"https?://[^ <>]+"),
    PatternRecognizer("phone", "PHONE_NUMBER", "0.40", r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
)


# ---------------------------------------------------------------------------
# Term lists: deny list and name list.


@dataclass(frozen=True)
class DenyListRecognizer(Recognizer):
    """Listed terms reported as their entity type, score 1.00.

    Terms are trimmed and compared without case; a match may not touch a
    letter, digit or underscore. Terms may overlap one another while one term's
    matches never overlap. Presence is tested with one regular expression per
    type; counts and spans come from one Aho-Corasick pass per text. Both treat
    letters as equal by the same rule, whatever the length of the list.
    """

    terms: tuple[tuple[str, str], ...]  # (entity_type, trimmed lower-case term), distinct
    name: str = "deny_list_scan"
    score: str = "1.00"

    @property
    def entity_types(self) -> tuple[str, ...]:
        return tuple(sorted({et for et, _ in self.terms}))

    def _hits(self, text: Column) -> Column:
        from piilens.operators.ner import TermListFactory, term_hits_udf

        return term_hits_udf(TermListFactory(self.terms))(text)

    def type_pattern(self, entity_type: str) -> str:
        """Any term of the type, for presence tests only."""
        terms = [t for et, t in self.terms if et == entity_type]
        return (
            r"(?iu)(?=[" + first_chars(terms) + r"])(?<![" + WORD + r"_])(?:"
            + trie_alternation(terms) + r")(?![" + WORD + r"_])"
        )

    def present(self, text: Column, entity_type: str) -> Column:
        return F.coalesce(text.rlike(self.type_pattern(entity_type)), F.lit(False))

    def entries(self, text: Column) -> list[Entry]:
        return [Entry(et, score_lit(self.score), self.present(text, et)) for et in self.entity_types]

    def term_counts(self, text: Column) -> Column:
        """``array<struct<entity_type, term, occurrences>>`` of the terms found in ``text``."""
        from piilens.operators.ner import TermListFactory, term_counts_udf

        return term_counts_udf(TermListFactory(self.terms))(text)

    def spans(self, text: Column) -> Column:
        return F.transform(
            self._hits(text),
            lambda h: F.struct(
                h["entity_type"].alias("entity_type"),
                h["start"].alias("start"),
                h["end"].alias("end"),
                score_lit(self.score).alias("score"),
                F.substring(text, h["start"] + 1, h["end"] - h["start"]).alias("text"),
            ),
        )


def name_boundary_pattern(terms: Sequence[str]) -> str:
    """Case-sensitive presence test of ``terms`` that may not touch a letter or digit."""
    return (
        r"(?=[" + first_chars(terms) + r"])(?<![" + WORD + r"])(?:"
        + trie_alternation(terms) + r")(?![" + WORD + r"])"
    )


@dataclass(frozen=True)
class NameListPresence(Recognizer):
    """Native presence test of a name list, for profiles.

    ``levels`` maps each entity type to ``(score, terms)`` pairs, best score
    first; a cell's score for a type is the first level whose terms occur. One
    alternation over all of a type's terms gates the level tests, so texts
    without any name cost one regex scan per type.
    """

    levels: tuple[tuple[str, tuple[tuple[str, tuple[str, ...]], ...]], ...]
    name: str = "ner_name_list"

    @property
    def entity_types(self) -> tuple[str, ...]:
        return tuple(et for et, _ in self.levels)

    def entries(self, text: Column) -> list[Entry]:
        out = []
        for et, levels in self.levels:
            all_terms = [t for _, terms in levels for t in terms]
            gate = F.coalesce(text.rlike(name_boundary_pattern(all_terms)), F.lit(False))
            score = None
            for sc, terms in levels:
                cond = text.rlike(name_boundary_pattern(terms))
                score = F.when(cond, score_lit(sc)) if score is None else score.when(cond, score_lit(sc))
            out.append(Entry(et, F.when(gate, score), gate))
        return out

    def spans(self, text: Column) -> Column:
        raise NotImplementedError("name-list spans come from the tagger")


@dataclass(frozen=True)
class TaggedNames(Recognizer):
    """Any tagger (a model, a name list, your own function on batches of texts) as a recognizer.

    ``factory`` builds the tagger once per Python worker. ``label_types`` maps
    the raw labels kept to entity types; every span scores ``fixed`` when given,
    else its own confidence rounded to two decimals.
    """

    factory: object
    label_types: tuple[tuple[str, str], ...]
    fixed: str | None = None
    name: str = "ner_name_list"

    @property
    def entity_types(self) -> tuple[str, ...]:
        return tuple(sorted({et for _, et in self.label_types}))

    def entries(self, text: Column) -> list[Entry]:
        return entries_from_spans(self.spans(text), self.entity_types)

    @cached_property
    def _tagger(self):
        from piilens.operators.ner import tagger_udf

        return tagger_udf(self.factory)

    def error(self, text: Column) -> Column:
        return self._tagger(text)["error"]

    def spans(self, text: Column) -> Column:
        mapping = F.create_map(*[x for k, v in self.label_types for x in (F.lit(k), F.lit(v))])
        typed = F.transform(
            self._tagger(text)["spans"],
            lambda s: F.struct(
                F.try_element_at(mapping, s["label"]).alias("entity_type"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                (F.round(s["score"], 2).cast(SCORE_TYPE) if self.fixed is None else score_lit(self.fixed)).alias("score"),
                F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("text"),
            ),
        )
        return F.filter(typed, lambda s: s["entity_type"].isNotNull())


def fixed_score_levels(
    listings: Sequence[tuple[str, str]], label_map: dict[str, str], score: str
) -> tuple[tuple[str, tuple[tuple[str, tuple[str, ...]], ...]], ...]:
    """Levels for a tagger without confidence: every kept label scores ``score``."""
    by_type: dict[str, set[str]] = {}
    for term, label in listings:
        et = label_map.get(label)
        if et is not None and term:
            by_type.setdefault(et, set()).add(term)
    return tuple((et, ((score, tuple(sorted(terms))),)) for et, terms in sorted(by_type.items()))


def scored_levels(
    listings: Sequence[tuple[str, str, str]],
) -> tuple[tuple[str, tuple[tuple[str, tuple[str, ...]], ...]], ...]:
    """Levels from ``(term, entity_type, rounded score)`` listings, best score first per type."""
    by_type: dict[str, dict[str, set[str]]] = {}
    for term, et, sc in listings:
        if term:
            by_type.setdefault(et, {}).setdefault(sc, set()).add(term)
    return tuple(
        (
            et,
            tuple((sc, tuple(sorted(terms))) for sc, terms in sorted(levels.items(), key=lambda kv: -Decimal(kv[0]))),
        )
        for et, levels in sorted(by_type.items())
    )


# ---------------------------------------------------------------------------
# Cell results: the best score per entity type in one text.

CONTEXT_WORDS: dict[str, tuple[str, ...]] = {
    # Column-name words that support a finding of each entity type.
    "PHONE_NUMBER": ("phone", "mobile", "tel", "cell"),
    "EMAIL_ADDRESS": ("email", "mail"),
    "IP_ADDRESS": ("ip",),
    "URL": ("url", "referrer"),
    "DATE_TIME": ("date", "birth"),
    "CREDIT_CARD": ("card", "payment"),
    "CRYPTO": ("wallet",),
    "MEDICAL_LICENSE": ("licence", "license"),
}

RESULT_TYPE = T.ArrayType(
    T.StructType([T.StructField("entity_type", T.StringType()), T.StructField("score", SCORE_TYPE)])
)


def name_words(column_name: Column) -> Column:
    """Lower-case words of a column name, split at underscores, digits and lower-to-upper changes."""
    spaced = F.regexp_replace(column_name, r"([a-z])([A-Z])", "$1_$2")
    words = F.split(F.lower(spaced), r"[_0-9]+")
    return F.filter(words, lambda w: F.length(w) > 0)


def cell_results(
    text: Column,
    recognizers: Sequence[Recognizer],
    threshold: str | None = "0.1",
    boost: str | None = None,
    column_name: Column | None = None,
) -> Column:
    """``array<struct<entity_type, score>>``: best score per type found, ascending by type.

    ``boost`` raises a type's score (capped at 1.00) when a context word of
    that type is among the column name's words; it is applied before the
    threshold, which drops scores below it.
    """
    words = name_words(column_name) if (boost is not None and column_name is not None) else None
    by_type: dict[str, list[Column]] = {}
    for rec in recognizers:
        for e in rec.entries(text):
            score = e.score
            ctx = CONTEXT_WORDS.get(e.entity_type)
            if words is not None and ctx:
                raised = F.least(score + score_lit(boost), score_lit("1.00")).cast(SCORE_TYPE)
                score = F.when(F.arrays_overlap(words, F.array(*[F.lit(w) for w in ctx])), raised).otherwise(score)
            keep = e.present
            if threshold is not None:
                keep = keep & (score >= F.lit(Decimal(str(threshold))))
            by_type.setdefault(e.entity_type, []).append(F.when(keep, score))
    if not by_type:
        return F.array().cast(RESULT_TYPE)
    elements = []
    for et in sorted(by_type):
        scores = by_type[et]
        best = scores[0] if len(scores) == 1 else F.greatest(*scores)
        elements.append(F.struct(F.lit(et).alias("entity_type"), best.alias("score")))
    # Filtered afterwards, so that each detector searches the text once.
    return F.filter(F.array(*elements), lambda r: r["score"].isNotNull())
