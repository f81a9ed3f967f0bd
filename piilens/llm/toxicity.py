"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other; the probability of each
earlier category is an input of the later models. While fitting, those inputs
come from models that have not seen the row (out-of-fold), so that later models
do not trust them more than they deserve. Inputs are the words that a document
holds; a first test keeps only words tied to the category.

The models are fitted on a bounded sample of labelled rows and applied to all
documents where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.llm.text import Texts, text_slices
from piilens.llm.words import LOWER, WORD_BYTES
from piilens.session import ship_package

#: Labelled rows used for fitting; more than this adds time on the driver, not accuracy.
LABELLED_ROWS = 8000
FOLDS = 5
#: Words that may be inputs of one category.
WORDS = 400


def word_sets(texts: Texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each row as (row, hash) or, with sorted hashes ``wanted``, (row, place in it)."""
    starts, ends, first = texts.words(WORD_BYTES)
    hashes = Texts(0, LOWER[texts.data], texts.offsets).hashes(starts, ends)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    if wanted is None:
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        return rows[new], hashes[new]
    place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    hit = wanted[place] == hashes
    pairs = np.unique(rows[hit] * len(wanted) + place[hit])
    return pairs // len(wanted), pairs % len(wanted)


def _ratio(with_word: np.ndarray, in_class: np.ndarray, size: int, positive: int) -> np.ndarray:
    """Log-likelihood ratio of each word's table of counts against independence."""
    table = [
        (in_class, with_word * positive / size),
        (with_word - in_class, with_word * (size - positive) / size),
        (positive - in_class, (size - with_word) * positive / size),
        (size - with_word - positive + in_class, (size - with_word) * (size - positive) / size),
    ]
    return 2 * sum(np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(due, 1e-12)), 0) for seen, due in table)


def _fit_linear(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class Chain:
    """Fitted models: the words they look at and, per category, one weight per word, earlier category and intercept."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, rows: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
        """One column per category for ``count`` rows, given which words each row holds."""
        known = np.zeros((count, len(self.weights)))
        for i, weights in enumerate(self.weights):
            n = len(self.words)
            score = np.bincount(rows, weights[:n][places], count) + known[:, :i] @ weights[n:-1] + weights[-1]
            known[:, i] = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        return known


def fit_chain(word_lists: list[np.ndarray], labels: dict[str, np.ndarray]) -> Chain:
    """Fit one model per category, in the order of ``labels``; a category without both classes gets its constant rate."""
    size = len(word_lists)
    counts = np.array([len(w) for w in word_lists], np.int64)
    rows = np.repeat(np.arange(size), counts)
    distinct, place = np.unique(np.concatenate([*word_lists, np.zeros(0, np.uint64)]), return_inverse=True)
    with_word = np.bincount(place, minlength=len(distinct))
    # Among n unrelated words, about one reaches a ratio of 2 log n by chance: the more words, the higher the bar.
    least = 2 * np.log(max(len(distinct), 2))
    chosen: set[int] = set()
    for y in labels.values():
        ratio = _ratio(with_word, np.bincount(place, y[rows], len(distinct)), max(size, 1), int(y.sum()))
        chosen |= {int(i) for i in np.argsort(-ratio, kind="stable")[:WORDS] if ratio[i] >= least}
    kept = np.array(sorted(chosen), np.int64)
    column = np.full(len(distinct), -1)
    column[kept] = np.arange(len(kept))
    x = np.zeros((size, len(kept)))
    inside = column[place] >= 0
    x[rows[inside], column[place][inside]] = 1
    fold = np.arange(size) % FOLDS
    earlier = np.zeros((size, 0))
    weights = []
    for y in labels.values():
        inputs = np.column_stack([x, earlier])
        unseen = np.full(size, float(y.mean()) if size else 0.0)
        if 0 < y.sum() < size:
            weights.append(_fit_linear(inputs, y))
            for k in range(FOLDS):
                part = _fit_linear(inputs[fold != k], y[fold != k])
                unseen[fold == k] = 1 / (1 + np.exp(-np.clip(inputs[fold == k] @ part[:-1] + part[-1], -30, 30)))
        else:
            constant = np.zeros(inputs.shape[1] + 1)
            constant[-1] = 30.0 if size and y.all() else -30.0
            weights.append(constant)
        earlier = np.column_stack([earlier, unseen])
    return Chain(tuple(labels), distinct[kept], weights)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, categories: dict[str, str],
    id_col: str = "doc_id", text_col: str = "text", most: int = LABELLED_ROWS,
) -> Chain:
    """Fit the chain on at most ``most`` labelled rows, drawn by a hash of their id.

    ``categories`` names them in order, each with an SQL condition on
    ``labels``; rows where a condition is null are left out. Without labelled
    rows every probability is 0.
    """
    ship_package(documents.sparkSession)
    names = [f"_c{i}" for i in range(len(categories))]
    rated = labels.select(F.col(id_col).alias("_id"), *(F.expr(c).cast("int").alias(n) for n, c in zip(names, categories.values(), strict=True)))
    rated = rated.dropna().orderBy(F.xxhash64("_id"), "_id", *names).limit(most)
    # The labelled rows are few by the limit, so they go to the documents.
    found = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(rated), "_id")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                rows, hashes = word_sets(texts)
                ends = np.searchsorted(rows, np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                own = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([own.column(0), lists, *own.columns[2:]], names=["_id", "_words", *names])

    fields = [found.schema["_id"], T.StructField("_words", T.ArrayType(T.LongType())), *(T.StructField(n, T.IntegerType()) for n in names)]
    # Repeated ids in either table could multiply rows, so the limit holds here too.
    table = found.mapInArrow(words, T.StructType(fields)).limit(most).toArrow().sort_by("_id")
    lists = [np.array(w, np.int64).view(np.uint64) for w in table["_words"].to_pylist()]
    return fit_chain(lists, {c: np.array(table[n].to_pylist(), float) for c, n in zip(categories, names, strict=True)})


def toxicity(documents: DataFrame, chain: Chain, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """All rows and columns, with ``probabilities`` by category and ``toxic``: whether the last category reaches ``threshold``.

    A null or empty text gets the probabilities of a document without known
    words. Columns of the same names are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(chain)
    rest = [c for c in documents.columns if c not in ("probabilities", "toxic")]
    at = rest.index(text_col)
    rows = documents.select(*rest)
    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL("probabilities array<double>, toxic boolean").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in batches:
            for texts in text_slices(batch.column(at)):
                pairs = word_sets(texts, fitted.words) if len(fitted.words) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
                p = fitted.probabilities(*pairs, len(texts))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * p.shape[1], pa.int32()), pa.array(p.ravel()))
                own = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, lists, pa.array(p[:, -1] >= threshold)], names=[*rest, "probabilities", "toxic"])

    return rows.mapInArrow(score, schema)
