"""Personal data in texts: fixed patterns, and a character model for what they miss.

The patterns give exact spans. The model has learned from labelled spans what
such data looks like in context, so it also finds numbers and addresses written
in other ways; a check per kind keeps what can be one. All spans of these kinds
hold a digit or an ``@``, so the model reads the windows that have either and
would find nothing in the others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.llm import char_tagger as C
from piilens.session import ship_package

TOLD = re.compile("[0-9@]")
#: Training reads shorter windows than scanning, which saves time and costs no accuracy.
TRAINED = 96
#: Windows that go through the model at once.
TOGETHER = 512


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit of a number of ASCII digits is the right check digit."""
    twice = "0246813579"
    return sum(map(int, number[-1::-2] + "".join(twice[int(d)] for d in number[-2::-2]))) % 10 == 0


def octets(address: str) -> bool:
    return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in address.split("."))


_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@``: the letters around each are looked at once, whatever the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def matches(pattern: str, least: int = 0, most: int = 0) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Non-overlapping matches, of ``least`` to ``most`` digits if given. A pattern must not look at a character over and over."""
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if not most or least <= len(digits(m[0])) <= most)


def written(pattern: str, least: int = 0, most: int = 0) -> Callable[[str], bool]:
    return lambda s: re.fullmatch(pattern, s) is not None and (not most or least <= len(digits(s)) <= most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``find`` gives all that is written in its usual way and ``valid`` drops what
    cannot be real. ``possible`` is what other ways of writing it have in common.
    """

    name: str
    label: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    possible: Callable[[str], bool]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return ((start, end) for start, end in self.find(text) if self.valid(text[start:end]))


KINDS = (
    Kind("email", "EMAIL_ADDRESS", emails, lambda s: True, written(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@.]+")),
    Kind("ip", "IP_ADDRESS", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), octets, written(r"(?=[^:]*:[^:]*:)[0-9A-Fa-f:.]+")),
    Kind("card", "CREDIT_CARD", matches(r"[0-9]++(?:[ -][0-9]++)*+", 14, 19), lambda s: luhn(digits(s)),
         lambda s: written("[0-9][0-9 ./-]+[0-9]", 13, 19)(s) and luhn(digits(s))),
    Kind("phone", "PHONE_NUMBER", matches(r"\+[0-9][ ().0-9-]+[0-9]", 10, 15), lambda s: True,
         written(r"[+(]{0,2}[0-9][ ()./0-9-]+[0-9]", 8, 15)),
)

SPANS = "array<struct<start:int,kind:int,end:int,learned:boolean>>"


# ---------------------------------------------------------------------------
# Learning from labelled spans.


def labelled_windows(text: str, spans: list[tuple[int, int, int]], pick: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of a text's symbols and their tags: one around each labelled span, at a random place in it, and one anywhere."""
    x = C.symbols(C.code_points(text))
    tags = np.zeros(len(x), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start : start + 1] = 2 * kind + 1
    room = TRAINED
    firsts = [start - int(pick.integers(0, room - 40)) for _, start, _ in spans]
    told = [m.start() for m in TOLD.finditer(text)]
    firsts.append(told[int(pick.integers(len(told)))] - int(pick.integers(0, room)) if told else 0)
    for first in firsts:
        first = max(0, min(first, len(x) - room))
        part = slice(first, first + room)
        pad = (0, room - len(x[part]))
        yield np.pad(x[part], pad), np.pad(tags[part], pad)


def drawn(texts: DataFrame, most: int, longest: int, seed: int) -> DataFrame:
    """At most ``most`` different rows with a text of at most ``longest`` characters, drawn by a hash of the text.

    The hashes are ranked first, so that only the rows drawn leave their tasks.
    """
    draw = F.xxhash64("text", F.lit(seed))
    fit = texts.where(F.length("text").between(1, longest))
    last = fit.select(draw.alias("draw")).distinct().orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    return fit.where(draw <= F.lit(last)).distinct().orderBy(draw, "text").limit(most)


def fit_tagger(labelled: DataFrame, corpus: DataFrame | None = None, most_texts: int = 1000, longest: int = 20_000, seed: int = 7) -> C.Tagger:
    """A tagger trained on texts with labelled spans.

    ``labelled`` has ``text`` and ``spans``, an array of ``struct<label, start,
    end>`` in characters; other labels than those of ``KINDS`` are not learned.
    Texts of ``corpus`` (``text``) are labelled by the patterns, so that the
    model knows the prose it will read. From each, training takes at most
    ``most_texts`` texts of at most ``longest`` characters, drawn by a hash.
    """
    pick, windows = np.random.default_rng(seed), []
    number = {kind.label: i for i, kind in enumerate(KINDS)}
    draw = lambda texts: drawn(texts, most_texts, longest, seed).collect()
    for text, spans in draw(labelled.select("text", "spans")):
        known = {(number[s["label"]], s["start"], s["end"]) for s in spans or () if s["label"] in number and s["start"] < s["end"]}
        windows += labelled_windows(text, sorted(known), pick)
    for (text,) in draw(corpus.select("text").where(F.col("text").rlike(TOLD.pattern))) if corpus is not None else ():
        windows += labelled_windows(text, [(i, *span) for i, kind in enumerate(KINDS) for span in kind.find(text)], pick)
    if not windows:  # nothing to learn: everything is outside
        windows = [(np.zeros(TRAINED, np.uint8), np.zeros(TRAINED, np.uint8))]
    x, tags = map(np.stack, zip(*windows))
    return C.train(x, tags, len(KINDS), seed=seed)


# ---------------------------------------------------------------------------
# Finding spans in every text.


def _learned(texts: list[str], tagger: C.Tagger) -> list[list[C.Span]]:
    """The model's spans in each text, reconciled over its windows and checked."""
    found: list[list[tuple[int, list[C.Span]]]] = [[] for _ in texts]
    waiting: list[tuple[int, int, np.ndarray]] = []

    def run() -> None:
        if waiting:
            for (row, at, _), spans in zip(waiting, tagger.spans(np.stack([x for _, _, x in waiting]))):
                found[row].append((at, spans))
            waiting.clear()

    for row, text in enumerate(texts):
        if not TOLD.search(text):
            continue
        codes = C.code_points(text)
        told = np.flatnonzero((codes == 64) | ((codes >= 48) & (codes <= 57)))
        for at in C.window_starts(len(codes)):
            near = np.searchsorted(told, at)
            if near < len(told) and told[near] < at + C.WINDOW:
                x = C.symbols(codes[at : at + C.WINDOW])
                waiting.append((row, at, np.pad(x, (0, C.WINDOW - len(x)))))
                if len(waiting) == TOGETHER:
                    run()
    run()
    return [
        [s for s in C.reconciled(windows, len(text)) if TOLD.search(text, s[1], s[2]) and KINDS[s[0]].possible(text[s[1] : s[2]])]
        for text, windows in zip(texts, found)
    ]


def _spans(text: str, learned: list[C.Span]) -> list[dict]:
    """The patterns' spans, and those learned ones that touch none of them, by start and kind."""
    fixed = [(start, i, end, False) for i, kind in enumerate(KINDS) for start, end in kind.spans(text)]
    covered = sorted((start, end) for start, _, end, _ in fixed)
    at, free = 0, []
    for kind, start, end, _ in learned:  # in order
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at == len(covered) or covered[at][0] >= end:
            free.append((start, kind, end, True))
    return [dict(zip(("start", "kind", "end", "learned"), s)) for s in sorted(fixed + free)]


def _found(batches: Iterator[pa.RecordBatch], tagger: C.Tagger, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            texts = [text or "" for text in part.column(1).to_pylist()]
            spans = [_spans(text, learned) for text, learned in zip(texts, _learned(texts, tagger))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, schema.field(1).type)], schema=schema)


def personal_spans(documents: DataFrame, tagger: C.Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row's text.

    Returns one row per input row: the id and ``spans``, an array of ``start``,
    ``kind`` (its place in ``KINDS``), ``end`` and ``learned``, in characters,
    end exclusive, ordered by start, then kind. Spans of the patterns may
    overlap each other; the model's overlap no other span and are shorter than
    62 characters. A null text has none. Repeated rows are all returned; other
    columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import ArrayType, StructType

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType().add("id", rows.schema["id"].dataType).add("spans", ArrayType.fromDDL(SPANS))
    arrow = to_arrow_schema(schema)
    found = rows.mapInArrow(lambda batches: _found(batches, tagger, arrow), schema)
    return found.select(F.col("id").alias(id_col), "spans")
