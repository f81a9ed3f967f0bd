"""Profiles where words just before a finding make it surer: ``call 9123 4567`` rather than ``order 9123 4567``.

Every text is scanned once. Only texts in which a detector has found something
and a telling word occurs are looked at again, to measure how many words lie
between the two.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.operators import detectors as D
from piilens.operators.scoring import entity_aggregates, sort_summary, with_scores
from piilens.plans.profiles import analysis_text, distinct_cells
from piilens.session import ship_package
from piilens.sources.cells import KEY

#: Words of a column's name also tell in a text, and a call leads to a telephone number.
NEAR_WORDS: dict[str, tuple[str, ...]] = D.CONTEXT_WORDS | {"PHONE_NUMBER": (*D.CONTEXT_WORDS["PHONE_NUMBER"], "call")}


def letter_runs(text: str) -> Iterator[tuple[int, str]]:
    """End and lower-case form of the longest runs of letters of any script."""
    for m in re.finditer(r"[^\W\d_]+", text):
        # The pattern also takes numerals that are no digits, such as a raised two; they part words like a space.
        spaced = m[0] if m[0].isalpha() else "".join(c if c.isalpha() else " " for c in m[0])
        for word in re.finditer(r"[^ ]+", spaced):
            yield m.start() + word.end(), word[0].lower()


def backed_types(text: str, spans: Sequence[tuple[str, int]], words: Mapping[str, frozenset], window: int) -> set[str]:
    """Entity types with a span ``(type, start)`` that has one of its type's words among the last ``window`` before it."""
    runs = list(letter_runs(text))
    ends = [end for end, _ in runs]
    out = set()
    for kind, start in spans:
        before = bisect_right(ends, start)
        if kind not in out and any(word in words[kind] for _, word in runs[max(0, before - window) : before]):
            out.add(kind)
    return out


def _backed_udf(words: Mapping[str, Sequence[str]], window: int):
    known = {kind: frozenset(listed) for kind, listed in words.items()}

    @F.pandas_udf("array<string>")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series([
                sorted(backed_types(t, [(s["entity_type"], s["start"]) for s in found], known, window)) if t is not None and found is not None else []
                for t, found in zip(texts, spans)
            ], dtype=object)

    return run.asNondeterministic()  # called once, not in every place that uses its result


def near_words_profile(
    cells: DataFrame,
    recognizers: Sequence[D.Recognizer],
    boost: str = "0.35",
    window: int = 5,
    threshold: str = "0.1",
    words: Mapping[str, Sequence[str]] = NEAR_WORDS,
) -> DataFrame:
    """Profile of all cells where backed findings score ``boost`` more, up to 1.00.

    A pattern's match is backed if one of its type's ``words`` is among the last
    ``window`` words that end before it in the analysis text. Besides the
    scores there is ``hit_count``, the cells with a hit of the type, and
    ``backed_count``, those with a backed one.
    """
    ship_package(cells.sparkSession)
    patterns = [r for r in recognizers if isinstance(r, D.PatternRecognizer) and r.entity_type in words]
    text = F.col("text")
    scored = distinct_cells(cells).withColumn("text", analysis_text(cells)).withColumn("results", D.cell_results(text, recognizers, threshold=None))
    telling = "(?iu)(?<!\\p{L})(?:" + "|".join(sorted({D.java_quote(w) for r in patterns for w in words[r.entity_type]})) + ")(?!\\p{L})"
    placed = [F.transform(r.spans(text), lambda s: F.struct(s["entity_type"], s["start"])) for r in patterns]
    looked_at = F.exists("results", lambda r: r["entity_type"].isin([r.entity_type for r in patterns])) & text.rlike(telling)
    spans = F.when(looked_at, F.concat(*placed)) if patterns else F.lit(None).cast("array<struct<entity_type:string,start:int>>")
    # Unfolding a one-element array keeps the search apart from the call that uses it.
    found = scored.select(*KEY, "string_value", "w", "results", "text", F.explode(F.array(spans)).alias("spans"))
    backed = found.withColumn("backed", _backed_udf(words, window)(F.when(F.col("spans").isNotNull(), text), "spans"))
    raised = {r.entity_type: min(Decimal(r.score) + Decimal(str(boost)), Decimal(1)) for r in sorted(patterns, key=lambda r: Decimal(r.score))}
    raised_score = F.create_map(*(x for kind, score in raised.items() for x in (F.lit(kind), D.score_lit(score)))) if raised else None

    def with_boost(r):
        is_backed = F.array_contains("backed", r["entity_type"])
        best = F.greatest(r["score"], F.try_element_at(raised_score, r["entity_type"])) if raised else r["score"]
        return F.struct(r["entity_type"].alias("entity_type"), F.when(is_backed, best).otherwise(r["score"]).alias("score"), is_backed.alias("backed"))

    results = F.filter(F.transform("results", with_boost), lambda r: r["score"] >= F.lit(Decimal(threshold)))
    sums = with_scores(entity_aggregates(backed.withColumn("results", results), weight="w", counted="backed"))
    return sort_summary(sums.select(*KEY, "entity_type", "score", "max_score", F.col("value_count").alias("hit_count"), "backed_count"))
