"""Regex matches with exact code-point offsets, as native Spark expressions.

``regexp_extract_all`` returns the matches left to right without overlap, and
cutting the text at the same pattern gives what lies between them: both walk the
same sequence of matches, so a match's start is the summed length of all
earlier gaps and matches. ``length`` counts code points, so an emoji counts one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("text", T.StringType()),
        ]
    )
)


#: Stands for a match while a text is cut at its matches; texts that hold it themselves are cut by the pattern.
MARK = "\x1f"
#: Matches folded at once. A fold copies its list for every match, so long lists are folded in pieces.
PIECE = 512


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _fold(pairs: Column, start: Column) -> Column:
    """Spans of gaps and matches laid end to end from offset ``start``."""

    def step(acc: Column, x: Column) -> Column:
        begin = acc["pos"] + F.length(x["g"])
        end = begin + F.coalesce(F.length(x["m"]), F.lit(0))
        return F.struct(end.alias("pos"), F.concat(acc["starts"], F.array(begin.cast("int"))).alias("starts"))

    # Only offsets are gathered step by step, since each step copies what it has gathered.
    begin = F.struct(start.alias("pos"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(pairs, begin, step, lambda acc: acc["starts"])
    placed = lambda at: F.transform(pairs, lambda x, i: F.struct(
        F.get(at, i).alias("start"), (F.get(at, i) + F.length(x["m"])).cast("int").alias("end"), x["m"].alias("text")
    ))
    return F.filter(bound(starts, placed), lambda s: s["text"].isNotNull())


def _fold_pieces(pairs: Column) -> Column:
    """The same for long lists: piece lengths give each piece its offset, and pieces are folded one by one."""
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / PIECE).cast("int")), lambda i: F.slice(pairs, i * PIECE + 1, F.lit(PIECE)))
    length = lambda piece: F.aggregate(piece, F.lit(0), lambda n, x: n + F.length(x["g"]) + F.coalesce(F.length(x["m"]), F.lit(0)))
    starts = lambda parts: F.aggregate(parts, F.array(F.lit(0)), lambda acc, piece: F.concat(acc, F.array(F.get(acc, F.size(acc) - 1) + length(piece))))
    return bound(pieces, lambda parts: bound(starts(parts), lambda at: F.flatten(F.transform(parts, lambda piece, i: _fold(piece, F.get(at, i))))))


def _gaps(text: Column, pattern: str) -> Column:
    """The text between matches. ``split`` compiles its pattern anew for every text, so it gets a single character where it can."""
    marked = F.split(F.regexp_replace(text, pattern, MARK), MARK, -1)
    return F.when(F.instr(text, MARK) == 0, marked).otherwise(F.split(text, pattern, -1))


def match_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """``array<struct<start, end, text>>`` of the matches of ``pattern`` in ``text`` that are ``valid``.

    Offsets are 0-based code points, end exclusive; a null text gives null.
    A text without a valid match is searched once, others twice, and time grows
    with the number of matches.
    """

    def placed(matches: Column) -> Column:
        pairs = F.arrays_zip(_gaps(text, pattern).alias("g"), matches.alias("m"))
        return bound(pairs, lambda p: F.when(F.size(p) > PIECE, _fold_pieces(p)).otherwise(_fold(p, F.lit(0))))

    kept = placed if valid is None else lambda matches: F.filter(placed(matches), lambda s: valid(s["text"]))
    some = (lambda m: F.size(m) > 0) if valid is None else lambda m: F.exists(m, valid)
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return bound(matches, lambda m: F.when(m.isNull() | some(m), kept(m)).otherwise(F.array().cast(SPAN_TYPE)))
