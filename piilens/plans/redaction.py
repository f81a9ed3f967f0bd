"""Copies of tables whose texts hold no detected personal data.

Every row is rewritten where it lies: its strings, nested ones included, are
gathered into one array, scanned, and put back. Nothing is shuffled or joined,
so a copy costs one pass over the table, whatever its size and however its
values repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.operators import detectors as D
from piilens.operators import ner
from piilens.session import ship_package
from piilens.sources.catalog import quote

#: A found span: start, end, score in hundredths and entity type.
Found = tuple[int, int, int, str]


def stretches(spans: Sequence[Found]) -> Iterator[tuple[int, int, str]]:
    """Spans ``(start, end, score, type)`` that share a character, directly or through others, as one stretch.

    A stretch has the type of its highest-scoring span; ties go to the longer
    one, then to the type first in alphabetical order.
    """
    start = end = 0
    best: tuple | None = None
    for s, e, score, kind in sorted(spans):
        if s >= e:
            continue
        if best is not None and s >= end:
            yield start, end, best[2]
            best = None
        if best is None:
            start, end = s, e
        end = max(end, e)
        rank = (-score, s - e, kind)
        best = rank if best is None else min(best, rank)
    if best is not None:
        yield start, end, best[2]


def replaced(text: str, spans: Sequence[Found], mark: Callable[[str], str] = "<{}>".format) -> str:
    """The text with each stretch of spans replaced by the mark of its type."""
    out, at = [], 0
    for start, end, kind in stretches(spans):
        out += text[at:start], mark(kind)
        at = end
    return "".join([*out, text[at:]])


def _strings(value: Column, kind: T.DataType) -> Column | None:
    """All strings inside a value as one array; ``None`` if its type has none."""
    if isinstance(kind, T.StringType):
        return F.array(value.cast("string"))
    if isinstance(kind, T.ArrayType) and _strings(F.lit(None), kind.elementType) is not None:
        inner = F.flatten(F.transform(value, lambda x: _strings(x, kind.elementType)))
    elif isinstance(kind, T.MapType) and _strings(F.lit(None), kind.valueType) is not None:
        inner = _strings(F.map_values(value), T.ArrayType(kind.valueType))
    elif isinstance(kind, T.StructType):
        parts = [_strings(value.getField(f.name), f.dataType) for f in kind.fields if _has_strings(f.dataType)]
        if not parts:
            return None
        inner = F.concat(*parts)
    else:
        return None
    return F.coalesce(inner, F.array().cast("array<string>"))


def _has_strings(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return any(_has_strings(f.dataType) for f in kind.fields)
    inner = getattr(kind, "elementType", getattr(kind, "valueType", None))
    return isinstance(kind, T.StringType) or (inner is not None and _has_strings(inner))


def _put_back(value: Column, kind: T.DataType, changed: Column) -> Column:
    """The value with each string that ``changed`` maps to another replaced. Map keys stay: two could become one."""
    if not _has_strings(kind):
        return value
    if isinstance(kind, T.StringType):
        return F.coalesce(F.try_element_at(changed, value), value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _put_back(x, kind.elementType, changed))
    if isinstance(kind, T.MapType):
        return F.transform_values(value, lambda _, x: _put_back(x, kind.valueType, changed))
    fields = [_put_back(value.getField(f.name), f.dataType, changed).alias(f.name) for f in kind.fields]
    return F.when(value.isNotNull(), F.struct(*fields))


CHANGED = "array<struct<text:string,redacted:string>>"


def _replacing_udf(lists: Sequence[ner.TermListFactory], name_factory, mark: Callable[[str], str]):
    """Pandas UDF from a row's texts and their pattern spans to the texts that change, with what they become.

    Listed terms and names are looked for here, in one pass over each batch.
    """

    @F.pandas_udf(CHANGED)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        matchers = [ner.load_tagger(factory) for factory in lists]
        tagger = ner.load_tagger(name_factory) if name_factory is not None else None
        for rows, patterns in batches:
            texts = [text for row in rows for text in row]
            names = ner._tag_batch(tagger, texts, None) if tagger else ([()] * len(texts), [None] * len(texts))
            if failed := next((error for error in names[1] if error), None):
                raise RuntimeError(f"a text could not be scanned for names, so its copy would not be safe: {failed}")
            out, at = [], 0
            for row, spans in zip(rows, patterns):
                found: list[list[Found]] = [[] for _ in row]
                for s in spans:
                    found[s["text"]].append((s["start"], s["end"], s["score"], s["entity_type"]))
                changed = []
                for text, own, tagged in zip(row, found, names[0][at : at + len(row)]):
                    own += [(s, e, 100, kind) for m in matchers for kind, _, s, e in m.hits(text)]
                    own += [(s["start"], s["end"], FIXED, ner.FIXED_SCORE_LABELS[s["label"]]) for s in tagged if s["label"] in ner.FIXED_SCORE_LABELS]
                    if own:
                        changed.append({"text": text, "redacted": replaced(text, own, mark)})
                out.append(changed)
                at += len(row)
            yield pd.Series(out)

    return run.asNondeterministic()  # keeps the optimizer from copying the call to every place that uses its result


FIXED = round(100 * float(ner.FIXED_SCORE))


def redacted(df: DataFrame, recognizers: Sequence[D.Recognizer], name_factory=None, mark: Callable[[str], str] = "<{}>".format) -> DataFrame:
    """The table with the personal data in every string replaced, such as ``<EMAIL_ADDRESS>`` for an address.

    Rows, columns, nulls and all other characters stay as they are. Strings in
    arrays, structs and map values are redacted too. Each string is read alone,
    without the names of its table and column. If the tagger fails on a text,
    the job stops rather than letting it through.
    """
    ship_package(df.sparkSession)
    fields = [f for f in df.schema.fields if _has_strings(f.dataType)]
    if not fields:
        return df
    lists = [ner.TermListFactory(r.terms) for r in recognizers if isinstance(r, D.DenyListRecognizer)]
    native = [r for r in recognizers if not isinstance(r, D.DenyListRecognizer)]

    def found(texts: Column) -> Column:
        in_text = lambda text, i: F.transform(F.concat(*(r.spans(text) for r in native)), lambda s: F.struct(
            i.alias("text"), s["start"].alias("start"), s["end"].alias("end"), (s["score"] * 100).cast("int").alias("score"), s["entity_type"].alias("entity_type")
        ))
        nothing = F.array().cast("array<struct<text:int,start:int,end:int,score:int,entity_type:string>>")
        return F.flatten(F.transform(texts, in_text)) if native else nothing

    strings = F.concat(*(_strings(F.col(quote(f.name)), f.dataType) for f in fields))
    texts = F.array_distinct(F.filter(strings, lambda s: F.length(F.trim(s)) > 0))
    row = F.struct(*(F.col(quote(f.name)) for f in df.schema.fields)).alias("row")
    # Unfolding one-element arrays keeps these steps apart: merged into one projection, texts would be gathered and scanned repeatedly.
    gathered = df.select(row, F.explode(F.array(texts)).alias("texts"))
    scanned = gathered.select("row", "texts", F.explode(F.array(found(F.col("texts")))).alias("spans"))
    changed = _replacing_udf(lists, name_factory, mark)("texts", "spans")
    mapped = scanned.select("row", F.map_from_entries(changed).alias("changed"))
    return mapped.select(*(
        _put_back(F.col("row").getField(f.name), f.dataType, F.col("changed")).alias(f.name) for f in df.schema.fields
    ))
