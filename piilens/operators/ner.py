"""Named-entity recognition: label handling as DataFrame operations, taggers as batch inference.

A *tagger* maps a batch of texts to raw spans ``(label, start, end, score)``
with 0-based code-point offsets. It is built by a picklable *factory*, loaded
at most once per Python worker and called once per Arrow batch; a batch that
fails is retried text by text, so one bad text gives no spans and an error
message instead of failing the job.

The built-in tagger is a name list (gazetteer) matched with Aho-Corasick. A
trained model plugs in through the same factory interface.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.operators.detectors import SCORE_TYPE
from piilens.session import collect_bounded, ship_package

# Entity types that the model-based reports support, and which raw labels each accepts; raw ORGANIZATION and MISC are in no group.
DEFAULT_LABEL_GROUPS: tuple[tuple[frozenset[str], frozenset[str]], ...] = (
    (frozenset({"LOCATION"}), frozenset({"LOC", "LOCATION"})),
    (frozenset({"PERSON"}), frozenset({"PER", "PERSON"})),
    (frozenset({"ORGANIZATION"}), frozenset({"ORG"})),
)
# Raw labels renamed to report entity types; other labels pass through unchanged.
LABEL_TO_ENTITY = {"PER": "PERSON", "LOC": "LOCATION", "ORG": "ORGANIZATION"}
# Labels a confidence-free tagger keeps, and the entity type each becomes.
FIXED_SCORE_LABELS = {"PER": "PERSON", "PERSON": "PERSON", "LOC": "LOCATION", "LOCATION": "LOCATION"}
FIXED_SCORE = "0.85"
EXPLANATION = "Identified as %s by Named Entity Recognition"

RAW_SPAN = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)
TAGGER_RESULT = T.StructType(
    [T.StructField("spans", T.ArrayType(RAW_SPAN)), T.StructField("error", T.StringType())]
)

OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_outer(c: Column) -> Column:
    """Remove outer white space, Unicode spaces included."""
    return F.regexp_replace(c, OUTER_SPACE, "")


# ---------------------------------------------------------------------------
# Label handling on span tables (no model involved).


def label_groups_column(groups: Sequence[tuple[Sequence[str], Sequence[str]]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.array(*[F.lit(e) for e in sorted(ents)]).alias("entities"),
                F.array(*[F.lit(lbl) for lbl in sorted(labels)]).alias("labels"),
            )
            for ents, labels in groups
        ]
    )


def label_groups(
    spans: DataFrame,
    entities: Sequence[str] | None = None,
    groups: Sequence[tuple[Sequence[str], Sequence[str]]] | None = None,
    label_col: str = "label",
) -> DataFrame:
    """Keeps a span once per requested entity that shares a group with its raw label.

    Adds column ``entity``. Requested entities default to all that ``groups``
    name; others are skipped, and a name listed twice keeps its spans twice.
    """
    groups = DEFAULT_LABEL_GROUPS if groups is None else groups
    supported = list(dict.fromkeys(e for names, _ in groups for e in sorted(names)))
    requested = [e for e in (entities or supported) if e in supported]
    g = label_groups_column(groups)
    wanted = F.array(*[F.lit(e) for e in requested]) if requested else F.array().cast("array<string>")
    label = F.col(label_col)
    kept = F.filter(
        wanted,
        lambda e: F.exists(
            g, lambda grp: F.array_contains(grp["entities"], e) & F.array_contains(grp["labels"], label)
        ),
    )
    return spans.withColumn("entity", F.explode(kept))


def label_to_entity(label: Column, mapping: dict[str, str] | None = None) -> Column:
    """Raw label renamed by ``mapping`` (PER, LOC, ORG by default); others unchanged."""
    mapping = LABEL_TO_ENTITY if mapping is None else mapping
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, label), label)


def round_score(score: Column) -> Column:
    """Confidence rounded to two decimals, half away from zero."""
    return F.round(score, 2)


def normalize_spans(
    spans: DataFrame,
    entities: Sequence[str] | None = None,
    groups: Sequence[tuple[Sequence[str], Sequence[str]]] | None = None,
) -> DataFrame:
    """Raw model spans to typed, rounded entity spans (label groups, label map, rounding)."""
    kept = label_groups(spans, entities, groups)
    return kept.withColumn("entity_type", label_to_entity(F.col("label"))).withColumn(
        "score", round_score(F.col("score"))
    )


def explain(spans: DataFrame, recognizer: str = "ModelRecognizer") -> DataFrame:
    """Adds ``explanation``: recognizer name, rounded score and the raw label in words."""
    return spans.withColumn(
        "explanation",
        F.struct(
            F.lit(recognizer).alias("recognizer"),
            F.col("score").cast("double").alias("original_score"),
            F.format_string(EXPLANATION, F.col("label")).alias("textual_explanation"),
        ),
    )


# ---------------------------------------------------------------------------
# Taggers.


def is_word_char(ch: str) -> bool:
    """A letter of any script or a decimal digit."""
    cat = unicodedata.category(ch)
    return cat[0] == "L" or cat == "Nd"


@dataclass(frozen=True)
class NameListTagger:
    """Finds every occurrence of every listed term, overlaps included, case-sensitive.

    An occurrence may not touch a letter or digit of any script. A term listed
    under several labels or scores gives one span per listing.
    """

    listings: tuple[tuple[str, str, float], ...]  # (term, label, score)

    def __post_init__(self) -> None:
        by_term: dict[str, list[tuple[str, float]]] = {}
        for term, label, score in self.listings:
            if term:
                by_term.setdefault(term, []).append((label, float(score)))
        object.__setattr__(self, "_by_term", by_term)
        try:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for term in by_term:
                automaton.add_word(term, term)
            if by_term:
                automaton.make_automaton()
            object.__setattr__(self, "_automaton", automaton if by_term else None)
        except ImportError:
            object.__setattr__(self, "_automaton", None)

    def _occurrences(self, text: str) -> Iterator[tuple[str, int, int]]:
        automaton = self._automaton
        if automaton is not None:
            for last, term in automaton.iter(text):
                yield term, last - len(term) + 1, last + 1
            return
        for term in self._by_term:
            at = text.find(term)
            while at >= 0:
                yield term, at, at + len(term)
                at = text.find(term, at + 1)

    def tag(self, text: str) -> list[tuple[str, int, int, float]]:
        out = []
        for term, start, end in self._occurrences(text):
            if start > 0 and is_word_char(text[start - 1]):
                continue
            if end < len(text) and is_word_char(text[end]):
                continue
            for label, score in self._by_term[term]:
                out.append((label, start, end, score))
        out.sort(key=lambda s: (s[1], s[2], s[0], s[3]))
        return out

    def __call__(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, float]]]:
        return [self.tag(t) for t in texts]


@dataclass(frozen=True)
class NameListFactory:
    """Picklable factory of a :class:`NameListTagger`, keyed by its listings."""

    listings: tuple[tuple[str, str, float], ...]
    by_language: tuple[tuple[str, tuple[tuple[str, str, float], ...]], ...] = ()

    @property
    def key(self) -> str:
        return f"names:{hash((self.listings, self.by_language))}"

    def __call__(self) -> Callable:
        if not self.by_language:
            return NameListTagger(self.listings)
        taggers = {lang: NameListTagger(ls) for lang, ls in self.by_language}
        return LanguageTagger(taggers)


@dataclass(frozen=True)
class LanguageTagger:
    """Routes each text to the tagger of its language; texts of other languages get none."""

    taggers: dict

    def __call__(self, texts: Sequence[str], languages: Sequence[str] | None = None):
        languages = languages if languages is not None else ["en"] * len(texts)
        out = []
        for text, lang in zip(texts, languages):
            tagger = self.taggers.get(lang)
            out.append(tagger.tag(text) if tagger is not None else [])
        return out


_LOADED: dict[str, Callable] = {}


def load_tagger(factory) -> Callable:
    """The factory's tagger, built at most once per Python worker."""
    key = getattr(factory, "key", None) or repr(factory)
    tagger = _LOADED.get(key)
    if tagger is None:
        tagger = factory()
        _LOADED[key] = tagger
    return tagger


def _spans_as_records(spans) -> list[dict]:
    return [{"label": s[0], "start": int(s[1]), "end": int(s[2]), "score": float(s[3])} for s in spans]


def _tag_batch(tagger, texts: list, languages: list | None) -> tuple[list, list]:
    idx = [i for i, t in enumerate(texts) if isinstance(t, str) and t.strip()]
    spans: list = [[] for _ in texts]
    errors: list = [None for _ in texts]
    if not idx:
        return spans, errors
    batch = [texts[i] for i in idx]
    langs = [languages[i] for i in idx] if languages is not None else None
    try:
        tagged = tagger(batch, langs) if langs is not None else tagger(batch)
        for i, s in zip(idx, tagged, strict=True):
            spans[i] = _spans_as_records(s)
        return spans, errors
    except Exception:
        pass
    for i in idx:
        try:
            one = tagger([texts[i]], [languages[i]]) if languages is not None else tagger([texts[i]])
            spans[i] = _spans_as_records(one[0])
        except Exception as exc:
            errors[i] = f"{type(exc).__name__}: {exc}"
    return spans, errors


def tagger_udf(factory, with_language: bool = False):
    """Pandas UDF ``text [, language] -> struct<spans: array<raw span>, error: string>``.

    Null and blank texts give no spans and are not passed to the tagger.
    """
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    if with_language:

        @F.pandas_udf(TAGGER_RESULT)
        def run_lang(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            tagger = load_tagger(factory)
            for texts, langs in batches:
                spans, errors = _tag_batch(tagger, texts.tolist(), langs.tolist())
                yield pd.DataFrame({"spans": spans, "error": errors})

        return run_lang

    @F.pandas_udf(TAGGER_RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = load_tagger(factory)
        for texts in batches:
            spans, errors = _tag_batch(tagger, texts.tolist(), None)
            yield pd.DataFrame({"spans": spans, "error": errors})

    return run


def observe_failures(df: DataFrame, failures: Observation | None, error: Column, weight: Column | None = None) -> DataFrame:
    """``df`` unchanged; while it is computed, ``failures`` learns how many cells a tagger failed on.

    After the first action ``failures.get`` holds ``failed_count`` and ``error``,
    one of the messages. This costs no further pass over the data.
    """
    if failures is None:
        return df
    cells = F.lit(1).cast("long") if weight is None else weight
    return df.observe(
        failures, F.coalesce(F.sum(F.when(error.isNotNull(), cells)), F.lit(0).cast("long")).alias("failed_count"), F.min(error).alias("error")
    )


# ---------------------------------------------------------------------------
# Name lists from a terms table.


def name_listings(terms: DataFrame, language: str | None = "en", max_rows: int = 1_000_000) -> tuple:
    """``(term, label, score)`` listings of one language (all languages for ``None``), terms trimmed.

    The terms table is configuration: it is read on the driver and refused
    above ``max_rows`` rows.
    """
    df = terms
    if language is not None:
        df = df.where(F.col("language") == F.lit(language))
    df = df.select(trim_outer(F.col("term")).alias("term"), "label", F.col("score").cast("double").alias("score"))
    df = df.where(F.length("term") > 0)
    rows = collect_bounded(df, max_rows, "name list")
    return tuple(sorted((r["term"], r["label"], float(r["score"])) for r in rows))


def name_list_factory(terms: DataFrame, language: str = "en") -> NameListFactory:
    return NameListFactory(name_listings(terms, language))


def language_factory(terms: DataFrame, languages: Sequence[str] | None = None) -> NameListFactory:
    """One name list per language of the terms table (narrowed to ``languages``)."""
    listings = name_listings(terms, None)
    langs_rows = collect_bounded(
        terms.select(trim_outer(F.lower(F.col("language"))).alias("language")).distinct(), 10_000, "languages"
    )
    present = sorted(r["language"] for r in langs_rows)
    if languages is not None:
        present = [lang for lang in present if lang in set(languages)]
    per_lang = tuple((lang, name_listings(terms.where(trim_outer(F.lower(F.col("language"))) == lang), None)) for lang in present)
    return NameListFactory(listings, per_lang)


def rounded_listings(terms: DataFrame, language: str = "en", max_rows: int = 1_000_000) -> list[tuple[str, str, str]]:
    """``(term, entity_type, score)`` after label groups, label map and rounding, for profiles."""
    df = terms.where(F.col("language") == F.lit(language)).select(
        trim_outer(F.col("term")).alias("term"), "label", F.col("score").cast("double").alias("score")
    )
    df = normalize_spans(df.where(F.length("term") > 0))
    df = df.select("term", "entity_type", F.col("score").cast(SCORE_TYPE).cast("string").alias("score"))
    rows = collect_bounded(df, max_rows, "name list")
    return sorted({(r["term"], r["entity_type"], r["score"]) for r in rows})


def fixed_listings(terms: DataFrame, language: str = "en", max_rows: int = 1_000_000) -> list[tuple[str, str]]:
    df = terms.where(F.col("language") == F.lit(language)).select(trim_outer(F.col("term")).alias("term"), "label")
    rows = collect_bounded(df.where(F.length("term") > 0).distinct(), max_rows, "name list")
    return sorted((r["term"], r["label"]) for r in rows)


# ---------------------------------------------------------------------------
# Term lists matched without case in one pass per text.

TERM_HIT = T.StructType(
    [
        T.StructField("entity_type", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ]
)


class _Folding(dict):
    """Maps each letter to the one that stands for all its cases, as Java's regular expressions compare them."""

    def __missing__(self, code: int) -> str:
        upper = chr(code).upper()
        self[code] = folded = (upper if len(upper) == 1 else chr(code)).lower()[0]
        return folded


_FOLDING = _Folding()


def fold_case(text: str) -> str:
    """The text with cases made equal, letter by letter, so that offsets stay."""
    return text.lower() if text.isascii() else text.translate(_FOLDING)


@dataclass(frozen=True)
class TermListMatcher:
    """Occurrences of lower-case terms in a text, case ignored, not touching a letter, digit or ``_``.

    Each term's occurrences are taken left to right without overlap; different
    terms may overlap.
    """

    terms: tuple[tuple[str, str], ...]  # (entity_type, lower-case term)

    def __post_init__(self) -> None:
        types: dict[str, list[tuple[str, str]]] = {}
        for et, term in self.terms:
            if term:
                types.setdefault(fold_case(term), []).append((et, term))
        object.__setattr__(self, "_types", types)
        tagger = NameListTagger(tuple((t, "", 0.0) for t in types))
        object.__setattr__(self, "_tagger", tagger)

    def hits(self, text: str) -> list[tuple[str, str, int, int]]:
        low = fold_case(text)
        last_end: dict[str, int] = {}
        out = []
        for term, start, end in sorted(self._tagger._occurrences(low), key=lambda o: (o[1], o[2])):
            if start > 0 and (is_word_char(low[start - 1]) or low[start - 1] == "_"):
                continue
            if end < len(low) and (is_word_char(low[end]) or low[end] == "_"):
                continue
            if start < last_end.get(term, 0):
                continue
            last_end[term] = end
            for et, listed in self._types[term]:
                out.append((et, listed, start, end))
        return out


@dataclass(frozen=True)
class TermListFactory:
    terms: tuple[tuple[str, str], ...]

    @property
    def key(self) -> str:
        return f"terms:{hash(self.terms)}"

    def __call__(self) -> TermListMatcher:
        return TermListMatcher(self.terms)


TERM_COUNT = T.StructType(
    [
        T.StructField("entity_type", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("occurrences", T.IntegerType()),
    ]
)


def term_counts_udf(factory: TermListFactory):
    """Pandas UDF ``text -> array<struct<entity_type, term, occurrences>>``; null text gives null."""
    from collections import Counter

    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf(T.ArrayType(TERM_COUNT))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = load_tagger(factory)
        for texts in batches:
            out = []
            for t in texts:
                if not isinstance(t, str):
                    out.append(None)
                    continue
                counts = Counter((e, w) for e, w, _, _ in matcher.hits(t))
                out.append([{"entity_type": e, "term": w, "occurrences": n} for (e, w), n in sorted(counts.items())])
            yield pd.Series(out)

    return run


def term_hits_udf(factory: TermListFactory):
    """Pandas UDF ``text -> array<struct<entity_type, term, start, end>>``; null text gives null."""
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf(T.ArrayType(TERM_HIT))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = load_tagger(factory)
        for texts in batches:
            yield pd.Series(
                [
                    None
                    if not isinstance(t, str)
                    else [{"entity_type": e, "term": w, "start": s, "end": n} for e, w, s, n in matcher.hits(t)]
                    for t in texts
                ]
            )

    return run
