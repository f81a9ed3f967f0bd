"""Find passages of test questions in documents with one Aho-Corasick automaton.

Documents and test items are normalised alike: ASCII letters in lower case,
words of letters, digits and non-ASCII characters, one space between words.
The automaton holds every window of ``window`` consecutive item words (a
shorter item is one window of all its words). Each text is scanned once; match
ends are mapped back to the words, and so the characters, of the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.llm.text import Texts, runs, text_slices
from piilens.llm.words import LOWER, WORD_BYTES
from piilens.session import ship_package

SPACE, LINE_END = 0x20, 0x0A
#: Test text held by one automaton; more test text is split over several, each scanned in turn.
BLOCK_BYTES = 8 << 20


def normalised(texts: Texts) -> tuple[str, np.ndarray, np.ndarray]:
    """All rows as one string, ``" word word \\n"`` each; where each word ends in it; rows' first words.

    The string has one character for each UTF-8 byte.
    """
    starts, ends, first = texts.words(WORD_BYTES)
    lengths = ends - starts
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    word, place = runs(lengths)
    word_at = np.cumsum(lengths + 1) - lengths + 2 * row
    out = np.full(int(lengths.sum()) + len(starts) + 2 * len(texts), SPACE, np.uint8)
    out[word_at[word] + place] = LOWER[texts.data[starts[word] + place]]
    letters = np.concatenate([[0], np.cumsum(lengths + 1)])
    out[letters[first[1:]] + 2 * np.arange(1, len(texts) + 1) - 1] = LINE_END
    return out.tobytes().decode("latin-1"), word_at + lengths, first


def item_windows(items: list[tuple[object, str | None]], window: int) -> dict[str, tuple[int, list]]:
    """Each normalised window with its number of words and the ids of the items that hold it."""
    found: dict[str, tuple[int, list]] = {}
    for item, text in items:
        line = next(iter(text_slices(pa.array([text], pa.string()))))
        # Only spaces part words here: some bytes inside UTF-8 letters would count as white space too.
        words = [word for word in normalised(line)[0].rstrip("\n").split(" ") if word]
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            entry = found.setdefault(f" {' '.join(words[at:at + size])} ", (size, []))
            if item not in entry[1]:
                entry[1].append(item)
    return found


def _automaton(windows: dict[str, tuple[int, list]]) -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for text, value in windows.items():
        built.add_word(text, value)
    built.make_automaton()
    return built


def _scan(texts: Texts, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, np.ndarray, set]]:
    """For each row: its words, its first word's place, a mask of hit words, and the items found."""
    line, word_ends, first = normalised(texts)
    matches = [(end, *value) for end, value in automaton.iter(line)]
    change = np.zeros(len(word_ends) + 1, np.int64)
    items: dict[int, set] = {}
    if matches:
        last = np.searchsorted(word_ends, np.array([m[0] for m in matches]))
        np.add.at(change, last + 1, -1)
        np.add.at(change, last + 1 - np.array([m[1] for m in matches]), 1)
        for row, match in zip(np.searchsorted(first, last, side="right") - 1, matches, strict=True):
            items.setdefault(int(row), set()).update(match[2])
    hit = np.cumsum(change[:-1]) > 0
    for row in range(len(texts)):
        yield int(first[row + 1] - first[row]), int(first[row]), hit[first[row] : first[row + 1]], items.get(row, set())


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    """The test items in blocks of bounded size, split by a hash of their text."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-2 * size // BLOCK_BYTES)) if size > BLOCK_BYTES else 1
    for block in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block)
        yield [(row["item"], row["text"]) for row in part.collect()]


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any passage of a test item; all columns of the others stay. Options as for ``benchmark_hits``."""
    found = benchmark_hits(documents, benchmark, whole_rows=True, **options)
    return found.where(F.size("hit_words") == 0).select("row.*")


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
    whole_rows: bool = False,
) -> DataFrame:
    """Each document's words that lie in a passage of a test item.

    Returns one row per input row: the id, ``n_words``, ``hit_words`` (0-based
    places of hit words) and ``items`` (ids of the items found, as strings,
    sorted). A null or empty text has no words and no hits; rows with equal ids
    are judged one by one; other columns are not read, unless ``whole_rows`` asks
    for them as the struct ``row``. An empty benchmark hits nothing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(
        F.col(id_col), F.col(text_col).alias("_text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"),
        *([F.struct(*documents.columns).alias("row")] if whole_rows else []),
    )
    for items in _blocks(benchmark, item_col, text_col):
        windows = spark.sparkContext.broadcast(item_windows(items, window))

        def scan(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(windows.value)
            for batch in batches:
                counts, hits, found = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
                for texts in text_slices(batch.column(1)):
                    for words, _first, mask, items in _scan(texts, automaton) if len(automaton) else _unhit(texts):
                        row = len(counts)
                        counts.append(words)
                        if items:
                            hits[row] = np.union1d(hits[row], np.flatnonzero(mask)).astype(np.int32)
                            found[row] = sorted({*found[row], *map(str, items)})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string())), *batch.columns[5:]],
                    schema=batch.schema,
                )

        rows = rows.mapInArrow(scan, rows.schema)
    return rows.drop("_text")


def _unhit(texts: Texts) -> Iterator[tuple[int, int, np.ndarray, set]]:
    first = texts.words(WORD_BYTES)[2]
    for row in range(len(texts)):
        yield int(first[row + 1] - first[row]), int(first[row]), np.zeros(0, bool), set()
