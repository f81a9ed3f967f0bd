"""Count tokens of fields and sections from one encoding of the whole document.

The fields of a document are written one after the other, a line end after
each, and encoded once. The byte-level vocabulary is lossless, so the lengths
of the tokens give their spans. Sections (lines of each field) are intervals
over the same text; each token span is joined to them. A token that crosses a
boundary counts for one section by an explicit rule: ``"first"`` gives it to
the section of its first character, ``"last"`` to that of its last one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from piilens.llm.text import text_slices
from piilens.session import ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE_END = 0x0A
#: White space this long is encoded by itself: the encoder's search for its end overflows on a million characters.
LONG_SPACE = regex.compile(r"(?<!\p{White_Space})\p{White_Space}{10000,}+")

RESULT = (
    "n_tokens long, n_crossing long, field_tokens array<long>, "
    "sections array<struct<field:int,start:long,end:long,tokens:long>>"
)


def byte_encoding(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and each token's length in bytes."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def encoded(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any kind and length; control strings in it are ordinary text."""
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # The last character of white space goes with the word after it, the others are one piece.
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[at : space.start()])
        ids += encoding._core_bpe.encode_single_piece(text[space.start() : end].encode())
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def joined_spans(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each section, and how many tokens cross a boundary; both lists tile the same text."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    return np.bincount(first if rule == "first" else last, minlength=len(section_ends)), int((first != last).sum())


def section_tokens(
    documents: DataFrame,
    fields: tuple[str, ...] = ("source", "lang", "text"),
    rule: str = "first",
    ranks_path: str | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Token counts of each document, its fields and their lines.

    One row per input row: the id, ``n_tokens``, ``n_crossing`` (tokens that
    cross a boundary), ``field_tokens`` in the order of ``fields``, and
    ``sections`` with the field's place, the line's characters (0-based within
    the field, end exclusive, its line end included) and its tokens. Counts of
    sections add up to those of fields, and these to ``n_tokens``. A null field
    is empty; every field has at least one line. Other columns are not read.
    """
    if rule not in ("first", "last"):
        raise ValueError("rule must be 'first' or 'last'")
    spark = documents.sparkSession
    ship_package(spark)
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    # The last field ends without a line end; octet lengths tell where each field begins.
    rows = documents.select(
        F.col(id_col), F.concat_ws("\n", *parts).alias("_text"), F.array(*map(F.octet_length, parts)).alias("_sizes")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = byte_encoding(ranks.value)
        for batch in batches:
            spans = np.array(batch.column(2).flatten(), np.int64).reshape(-1, len(fields))
            for texts in text_slices(batch.column(1)):
                characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                totals, crossing, by_field, out = [], [], [], {"field": [], "start": [], "end": [], "tokens": [], "n": [0]}
                for row, text in enumerate(batch.column(1).slice(texts.first, len(texts)).to_pylist()):
                    at, to = texts.offsets[row], texts.offsets[row + 1]
                    ends = np.cumsum(sizes[np.array(encoded(encoding, text), np.int64)])
                    field_ends = np.cumsum(spans[texts.first + row] + 1)
                    field_ends[-1] = to - at
                    lines = np.flatnonzero(texts.data[at:to] == LINE_END) + 1
                    borders = np.union1d(lines[lines < to - at], field_ends[:-1])
                    borders = np.append(borders, to - at)
                    tokens, over = joined_spans(ends, borders, rule)
                    field = np.searchsorted(field_ends[:-1], borders, side="left")
                    field[-1] = len(fields) - 1
                    origin = np.concatenate([[0], field_ends[:-1]])[field]
                    start = np.concatenate([[0], borders[:-1]])
                    totals.append(len(ends))
                    crossing.append(over)
                    by_field.append(np.bincount(field, tokens, len(fields)).astype(np.int64))
                    out["field"].append(field)
                    out["start"].append(characters[at + start] - characters[at + origin])
                    out["end"].append(characters[at + borders] - characters[at + origin])
                    out["tokens"].append(tokens)
                    out["n"].append(len(borders))
                columns = [np.concatenate(out[name]) for name in ("field", "start", "end", "tokens")]
                sections = pa.StructArray.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["field", "start", "end", "tokens"]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(totals, pa.int64()), pa.array(crossing, pa.int64()),
                     pa.array(by_field, pa.list_(pa.int64())), pa.ListArray.from_arrays(pa.array(np.cumsum(out["n"]), pa.int32()), sections)],
                    names=[id_col, "n_tokens", "n_crossing", "field_tokens", "sections"],
                )

    return rows.mapInArrow(count, StructType([rows.schema[0], *StructType.fromDDL(RESULT).fields]))
