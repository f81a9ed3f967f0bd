"""Join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

1. Equal texts form a class; the rest works on one document of each class.
2. Documents that agree in a band of MinHash values meet in a bucket. Their
   values are compared step by step; a pair is dropped once the posterior
   probability that it reaches the threshold falls below a tolerance.
3. Pairs that survive are verified on the n-gram sets themselves. To bring each
   set to few tasks, documents travel by connected group of surviving pairs.

Buckets and groups are split into parts of bounded size, and each pair of parts
is one unit of work. Pairs are counted and merged where they are found; only
one row per document leaves a unit, however many pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.llm.components import components
from piilens.llm.text import NOT_SPACE, U64, Texts, mixed, span_hashes, text_slices
from piilens.session import materialize, ship_package

WORDS, THRESHOLD = 5, 0.8
BAND, BANDS = 5, 26
VALUES = BAND * BANDS
STEP_VALUES = 26
TOLERANCE = 1e-5
#: Documents of a bucket or group that one part holds, about.
PART = 400
FACTORS = mixed(np.arange(1, VALUES + 1, dtype=U64)) | U64(1)


def ngram_hashes(texts: Texts, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams and each row's first place among them; a shorter text is one n-gram."""
    starts, ends, first = texts.words(NOT_SPACE)
    words = texts.hashes(starts, ends)
    size = np.diff(first)
    count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    place = np.arange(int(count.sum())) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    return span_hashes(words, place, place + np.repeat(np.minimum(size, n), count)), np.concatenate([[0], np.cumsum(count)])


def minhashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (16 bits each) of every row that has n-grams."""
    begin = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begin), VALUES), np.uint16)
    for i, factor in enumerate(FACTORS if len(begin) else ()):
        out[:, i] = mixed(np.minimum.reduceat(hashes * factor, begin)) >> U64(48)
    return out


@lru_cache
def least_matches(threshold: float, tolerance: float) -> tuple[tuple[int, int], ...]:
    """For growing numbers of compared values, the matches that keep a pair.

    With all similarities equally likely beforehand, the posterior probability
    that the similarity is at least t, given m matches among n values, is that
    of at most m successes in n + 1 trials with chance t.
    """
    steps = []
    for n in range(STEP_VALUES, VALUES + 1, STEP_VALUES):
        m, total = 0, (1 - threshold) ** (n + 1)
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        steps.append((n, m))
    return tuple(steps)


def surviving_pairs(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of the rows of two MinHash tables that may be similar enough."""
    i, j = (x.ravel() for x in np.indices((len(a), len(b))))
    matches, done = np.zeros(len(i), np.int64), 0
    for n, least in least_matches(threshold, tolerance):
        for part in range(0, len(i), 1 << 16):
            run = slice(part, part + (1 << 16))
            matches[run] += (a[i[run], done:n] == b[j[run], done:n]).sum(1)
        keep = matches >= least
        i, j, matches, done = i[keep], j[keep], matches[keep], n
    return i, j


def _merged(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest place connected with each place."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _in_parts(rows: DataFrame, key: Column, size: Column, node: str) -> DataFrame:
    """Send each row to all pairs of parts of its group that hold its own part; ``unit`` names the pair."""
    parts = F.ceil(size / PART).cast("int")
    own = F.pmod(F.xxhash64(F.col(node)), parts).cast("int")
    rows = rows.withColumn("_parts", parts).withColumn("part", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    unit = F.struct(key.alias("group"), F.least("part", "_other").alias("x"), F.greatest("part", "_other").alias("y"))
    return rows.withColumn("unit", F.xxhash64(unit)).drop("_parts", "_other").repartition("unit").sortWithinPartitions("unit", "part", node)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _pairs_of_unit(parts: np.ndarray, nodes: np.ndarray, values: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Surviving pairs within a unit of one part, or between its two parts; a node is no partner of itself."""
    split = int(np.searchsorted(parts, parts[-1])) if parts[0] != parts[-1] else 0
    if split:
        i, j = surviving_pairs(values[:split], values[split:], threshold, tolerance)
        j = j + split
    else:
        i, j = surviving_pairs(values, values, threshold, tolerance)
    keep = (i < j) & (nodes[i] != nodes[j])
    return i[keep], j[keep]


def _candidates(classes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Edges ``(a, b)`` that connect the documents of surviving pairs, not one for each pair."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, BAND).astype(U64)
            key = np.full(values.shape[:2], 0, U64) + np.arange(BANDS, dtype=U64)
            for i in range(BAND):
                key = mixed(key * U64(65537) + values[:, :, i] + U64(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel().view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(values)), BANDS)))], names=["bucket", "node"]
            )

    buckets = classes.select("node", "values").mapInArrow(bands, "bucket long, node long")
    full = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(full, "bucket").join(classes.select("node", "values"), "node")
    units = _in_parts(members, F.col("bucket"), F.col("size"), "node").select("unit", "part", "node", "values")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for _, group in groupby(_rows(batches), key=itemgetter(0)):
            _, parts, nodes, values = zip(*group, strict=True)
            if len(nodes) > 1:
                nodes = np.array(nodes)
                i, j = _pairs_of_unit(np.array(parts), nodes, np.frombuffer(b"".join(values), np.uint16).reshape(-1, VALUES), threshold, tolerance)
                label = _merged(len(nodes), i, j)
                linked = label != np.arange(len(nodes))
                a += nodes[linked].tolist()
                b += nodes[label[linked]].tolist()
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return units.mapInArrow(prune, "a long, b long")


def _verified(documents: DataFrame, classes: DataFrame, groups: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Per unit and document with a link: ``node``, its ``links`` and the smallest node ``joined`` with it there."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    wanted = groups.join(sizes, "component").join(classes, "node")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                hashes, first = ngram_hashes(texts)
                own = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                rest = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in own], pa.binary()), *rest.columns[1:]], names=["ngrams", *names])

    names = ["node", "component", "size", "copies", "values"]
    found = documents.join(wanted, ["node", "content"]).dropDuplicates(["node", "content"]).select("text", *names)
    found = found.mapInArrow(sets, "ngrams binary, node long, component long, size long, copies long, values binary")
    units = _in_parts(found, F.col("component"), F.col("size"), "node").select("unit", "part", "node", "copies", "values", "ngrams")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), key=itemgetter(0)):
            _, parts, nodes, copies, values, ngrams = zip(*group, strict=True)
            if len(nodes) < 2:
                continue
            nodes, copies = np.array(nodes), np.array(copies)
            i, j = _pairs_of_unit(np.array(parts), nodes, np.frombuffer(b"".join(values), np.uint16).reshape(-1, VALUES), threshold, tolerance)
            size = np.array([len(x) // 8 for x in ngrams])
            _, places = np.unique(np.frombuffer(b"".join(ngrams), U64), return_inverse=True)
            own = np.split(places, np.cumsum(size)[:-1])
            shared, mark, last = np.zeros(len(i), np.int64), np.zeros(len(places), bool), -1
            for pair, (x, y) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
                if x != last:
                    if last >= 0:
                        mark[own[last]] = False
                    mark[own[x]] = True
                    last = x
                shared[pair] = np.count_nonzero(mark[own[y]])
            real = shared >= threshold * (size[i] + size[j] - shared) - 1e-9
            i, j = i[real], j[real]
            links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
            label = _merged(len(nodes), i, j)
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(links[linked].astype(np.int64)), pa.array(nodes[label[linked]])], names=["node", "links", "joined"]
            )

    return units.mapInArrow(verify, "node long, links long, joined long")


def near_copies(
    documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Links between documents whose sets of five-word sequences are similar enough.

    Returns one row per input row: the id, ``class_id`` (smallest id with the
    same text), ``group_id`` (smallest id connected by links) and ``n_links``
    (documents linked with it, copies included). Words are separated by ASCII
    white space; a text of fewer than five words is one sequence. A null text or
    one without words has no links and is its own class and group. Rows that
    repeat an id and text are each returned and count as copies. Ids are whole
    numbers; rows without an id are returned without links. Other columns are
    not read.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("long").alias("node"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("content", F.unhex(F.md5("text")))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                hashes, first = ngram_hashes(texts)
                full = np.flatnonzero(np.diff(first) > 0)
                own = batch.slice(texts.first, len(texts)).take(pa.array(full))
                values = [x.tobytes() for x in minhashes(hashes, first)]
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(values, pa.binary())], names=["node", "content", "values"])

    sketches = rows.where("node is not null").select("node", "content", "text").mapInArrow(
        sketch, T.StructType([T.StructField("node", T.LongType()), T.StructField("content", T.BinaryType()), T.StructField("values", T.BinaryType())])
    )
    classes = materialize(sketches.groupBy("content").agg(F.min("node").alias("node"), F.count("*").alias("copies"), F.first("values").alias("values")))
    groups = materialize(components(_candidates(classes, threshold, tolerance)))
    links = materialize(_verified(rows, classes, groups, threshold, tolerance))
    joined = components(links.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    known = classes.select("content", "node", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    known = known.join(joined, "node", "left").select(
        "content", F.col("node").alias("class_id"), F.coalesce("component", "node").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    # Both sides are plain shuffles, so a text that fills much of the table can be split.
    out = rows.select("node", "content").join(materialize(known), "content", "left")
    own = lambda name: F.when(F.col("node").isNull(), F.col("node")).otherwise(F.coalesce(name, "node")).alias(name)
    return out.select(
        F.col("node").alias(id_col), own("class_id"), own("group_id"),
        F.when(F.col("node").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
    )


def without_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one row of each group left, that of the smallest id; all columns stay.

    Rows are told apart by id and text: of rows that repeat both, one stays, and
    of several texts with one id, only those go that are near copies. Rows
    without an id stay.
    """
    rows = documents.where(F.col(id_col).isNotNull()).select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    found = near_copies(rows.select("key", F.col("row")[text_col].alias("text")), id_col="key", text_col="text", **options)
    linked = materialize(found.where("key != group_id").select("key", "group_id").distinct())
    members = linked.union(linked.select("group_id", "group_id").distinct())
    # Groups differ in size, so the first of each is found by an aggregate and the others by their own keys.
    first = rows.select("key", F.col("row")[id_col].alias("id")).join(members, "key").groupBy("group_id").agg(F.min(F.struct("id", "key")).alias("first"))
    extra = members.select("key").join(first.select("first.key"), "key", "left_anti")
    kept = rows.dropDuplicates(["key"]).join(extra, "key", "left_anti").select("row.*")
    return kept.unionByName(documents.where(F.col(id_col).isNull()))
