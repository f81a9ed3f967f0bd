"""Remove passages that already occur earlier in the corpus, found by suffix automata.

A window of ``window`` words is repeated if the same words start earlier, in a
document with a smaller id or earlier in the same one. Comparing every document
with the whole corpus would cost the square of its size, so windows first meet
by their anchor, the smallest hash of the word sequences inside them: equal
windows have equal anchors. The texts around one anchor form a reference shard,
small enough for an automaton of its own, and documents are streamed through it
in order. After each word the automaton tells the longest sequence ending there
that occurred before (the matching statistic).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.llm.text import NOT_SPACE, Texts, span_hashes, text_slices
from piilens.session import materialize, ship_package

WINDOW = 20
#: Words of an anchor; short enough that each window offers a choice, long enough that chance repeats are rare.
ANCHOR = 8


class SuffixAutomaton:
    """The automaton of all sequences read so far, one word at a time."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0
        self.sequences = 0

    def extend(self, word) -> int:
        """Read one word; the length of the longest sequence ending here that also ended earlier."""
        following, link, length = self.next, self.link, self.length
        new, at = len(following), self.last
        following.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            to = following[at][word]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(following)
                following.append(following[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and following[at].get(word) == to:
                    following[at][word] = copy
                    at = link[at]
                link[to] = link[new] = copy
        self.last = new
        return length[link[new]]

    def read(self, words: list, least: int) -> list[int]:
        """Read a new sequence; the places whose last ``least`` words occurred before."""
        self.sequences += 1
        self.extend(self.sequences)  # a number is no word, so nothing matches across sequences
        return [place for place, word in enumerate(words) if self.extend(word) >= least]


def anchored_windows(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Word spans, rows' first words, and runs of consecutive windows that share an anchor.

    A run is its row, anchor, first window and number of windows, and whether
    it may repeat itself.
    """
    starts, ends, first = texts.words(NOT_SPACE)
    words = texts.hashes(starts, ends)
    short = min(ANCHOR, window)
    count = max(0, len(words) - short + 1)
    place = np.arange(count)
    grams = span_hashes(words, place, place + short)
    choice = window - short + 1
    least, width = grams, 1
    while width < choice:
        step = min(width, choice - width)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        width += step
    last = np.repeat(first[1:] - window, np.diff(first))[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) <= last)
    value = least[at]
    again = np.zeros(count + 1, np.int64)
    for gap in range(1, min(choice, count - 1) + 1 if count > 1 else 1):
        again[:-1][: count - gap] |= grams[gap:] == grams[:-gap]
    again = np.concatenate([[0], np.cumsum(again)])
    new = np.ones(len(at), bool)
    new[1:] = (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(at)))
    run = at[begin]
    row = np.searchsorted(first, run, side="right") - 1
    return starts, ends, first, row, value[begin].view(np.int64), run, size, again[np.minimum(run + size + choice, count)] > again[run]


def _anchors(documents: DataFrame, window: int) -> DataFrame:
    """The anchors of each document; twice if a run may repeat itself."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                *_, row, anchor, _run, _size, again = anchored_windows(texts, window)
                times = np.where(again, 2, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts.first + np.repeat(row, times))), pa.array(np.repeat(anchor, times))], names=["id", "anchor"]
                )

    return documents.mapInArrow(find, "id long, anchor long")


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor occurs more than once."""
    held, met = None, False  # the last row so far, and whether it has been returned
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        anchor = table["anchor"].to_numpy()
        same = np.zeros(len(anchor) + 1, bool)
        same[1:-1] = anchor[1:] == anchor[:-1]
        keep = same[1:] | same[:-1]
        last = bool(keep[-1]) or (len(anchor) == 1 and met)
        keep[0] &= not met
        yield from table.filter(pa.array(keep)).to_batches()
        held, met = table.slice(len(anchor) - 1).to_batches()[0], last


def _copies(documents: DataFrame) -> DataFrame:
    """``(id, copied)``: documents whose whole text occurs with a smaller id, and that text's hash."""
    content = documents.select("id", F.md5("text").alias("copied"))
    several = content.groupBy("copied").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return content.join(materialize(several), "copied").where("id > first").select("id", "copied").distinct()


def _repeated_windows(documents: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """``(id, word, windows)``: runs of repeated windows, by the place of their first word."""
    anchors = _anchors(documents, window).repartition("anchor").sortWithinPartitions("anchor")
    # Whole copies are settled already; the documents that they copy stay.
    shared = anchors.mapInArrow(_met, "id long, anchor long").join(copies, "id", "left_anti").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                starts, ends, _, row, anchor, run, size, _ = anchored_windows(texts, window)
                keep = np.zeros(len(run), bool)
                borders = np.searchsorted(row, np.arange(len(texts) + 1))
                for i, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
                    keep[a:b] = np.isin(anchor[a:b], batch.column(2)[texts.first + i].values.to_numpy())
                row, anchor, run, size = row[keep], anchor[keep], run[keep], size[keep]
                first = np.searchsorted(starts, texts.offsets[:-1])
                raw = texts.data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[run].tolist(), ends[run + size + window - 2].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), batch.column(0).take(pa.array(texts.first + row)), pa.array(run - first[row]), pa.array(words, pa.binary())],
                    names=["anchor", "id", "word", "words"],
                )

    found = documents.join(shared, "id").mapInArrow(segments, "anchor long, id long, word long, words binary")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, automaton = None, {}, None
        for batch in batches:
            out = ([], [], [])
            for anchor, key, word, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, seen, automaton = anchor, {}, None
                words = text.split()
                if text in seen:  # the whole sequence has been read before
                    places = range(window - 1, len(words)) if seen[text] != (key, word) else ()
                elif seen or len(words) - len(set(words)) >= window:
                    if automaton is None:
                        automaton = SuffixAutomaton()
                        for earlier in seen:
                            automaton.read(earlier.split(), window)
                    places = automaton.read(words, window)
                else:
                    places = ()
                seen.setdefault(text, (key, word))
                for place in places:
                    begin = word + place - window + 1
                    if out[0] and out[0][-1] == key and out[1][-1] + out[2][-1] == begin:
                        out[2][-1] += 1
                    else:
                        for values, value in zip(out, (key, begin, 1), strict=True):
                            values.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], names=["id", "word", "windows"])

    return found.repartition("anchor").sortWithinPartitions("anchor", "id", "word").mapInArrow(stream, "id long, word long, windows long")


def without_repeats(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of its repeated windows.

    Returns the id, ``n_words``, ``removed`` (runs of removed words as ``start``
    and ``end``, exclusive) and ``kept``, the other words joined by one space.
    Windows are judged on the input, not on what is left. Words are separated by
    ASCII white space. A null text has no words. Rows that repeat an id and text
    are one document and are returned as often; ids of different texts should
    differ, else a repeat may stay. Rows without an id keep all their words.
    Other columns are not read.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.where("id is not null and text is not null")
    copies = materialize(_copies(texts))
    runs = _repeated_windows(texts, copies, window).withColumn("copied", F.lit(None).cast("string"))
    runs = runs.unionByName(copies, allowMissingColumns=True).groupBy("id").agg(
        F.collect_set(F.when(F.col("word").isNotNull(), F.struct("word", "windows"))).alias("runs"), F.collect_set("copied").alias("copied")
    )
    copy = F.coalesce(F.array_contains("copied", F.md5("text")), F.lit(False))
    joined = rows.join(runs, "id", "left").select("id", "text", F.col("runs.word").alias("word"), F.col("runs.windows").alias("windows"), copy.alias("copy"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                starts, ends, first = texts.words(NOT_SPACE)
                raw = texts.data.tobytes()
                counts, removed, kept = [], [], []
                for i in range(len(texts)):
                    a, b = int(first[i]), int(first[i + 1])
                    change = np.zeros(b - a + 1, np.int64)
                    word = batch.column(2)[texts.first + i]
                    if word.is_valid:
                        begin = word.values.to_numpy()
                        np.add.at(change, begin, 1)
                        np.add.at(change, begin + batch.column(3)[texts.first + i].values.to_numpy() + window - 1, -1)
                    if batch.column(4)[texts.first + i].as_py() and b - a >= window:
                        change[0], change[-1] = change[0] + 1, change[-1] - 1
                    gone = np.cumsum(change) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
                    counts.append(b - a)
                    removed.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
                    stay = a + np.flatnonzero(~gone[:-1])
                    kept.append(b" ".join([raw[x:y] for x, y in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.string())],
                    names=[id_col, "n_words", "removed", "kept"],
                )

    return joined.mapInArrow(cut, f"`{id_col}` long, n_words long, removed array<struct<start:long,end:long>>, kept string")
