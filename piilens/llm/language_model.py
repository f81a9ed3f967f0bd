"""Score texts with a small causal self-attention model on subword ids.

The model reads the subwords so far and predicts what kind of text goes on (its
language or register): a distribution over a few topics, each with its own word
frequencies. Words outside the list of common words are spelled by subwords,
each given the one before. Both estimates are mixed by the share of new words.

Context windows overlap: each reads ``2 * STRIDE`` subwords and predicts after
the last ``STRIDE``, so every word is scored once, with at least ``STRIDE``
subwords before it (or the document's start).

Topics and the counts of words and subwords come from all training documents.
The attention trains on all their words where they lie; Spark averages the
parameters of the tasks.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.llm.subwords import WordIds, vocabulary
from piilens.llm.text import NOT_SPACE, Texts, mixed, runs, text_slices
from piilens.llm.words import LOWER
from piilens.session import materialize, ship_package

STRIDE, DEPTH, TOPICS, INPUTS = 16, 16, 6, 1024
#: Words in the list that each task holds; all other words are looked up by a join.
LISTED_WORDS = 200_000
#: Pairs of subwords in the spelling model; rarer pairs are spelled by single frequencies.
LISTED_PAIRS = 400_000
#: The words that tell topics apart, and how many different ones a document has from which a topic may start.
TOPIC_WORDS, START_WORDS = 2000, 20
#: The share of new words that is kept for spelling them byte by byte.
BYTEWISE = 0.001
#: Windows worked on at once; their arrays then fit the processor cache.
BATCH = 128
#: How far each input of a window lies before each prediction; negative for later ones, which are masked.
BACK = np.arange(STRIDE)[:, None] + STRIDE - np.arange(2 * STRIDE)[None, :]
#: Products with ones sum rows faster than ``sum`` does.
ONES = np.ones((2 * STRIDE, 1), np.float32)


#: Columns with a word's count in each topic.
TIMES = [f"t{i}" for i in range(TOPICS)]
#: Columns with the probability of each topic at a word.
EXPECTED = [f"p{i}" for i in range(TOPICS)]


@dataclass
class Attention:
    """Parameters as tables over the most common subwords; the last row stands for all others."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    bias: np.ndarray
    follow: np.ndarray
    out: np.ndarray
    squares: dict = field(default_factory=dict)

    NAMES = ("query", "key", "value", "bias", "follow", "out")

    @classmethod
    def new(cls) -> Attention:
        random = np.random.default_rng(7)
        table = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        return cls(*(table(INPUTS, DEPTH) for _ in range(3)), np.zeros(2 * STRIDE, np.float32), np.zeros((INPUTS, TOPICS), np.float32), table(DEPTH, TOPICS))

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Topic probabilities after each of the last ``STRIDE`` inputs of each window."""
        q, k, v = (table.take(rows, axis=0) for table, rows in ((self.query, x[:, STRIDE:]), (self.key, x), (self.value, x)))
        weight = q @ k.transpose(0, 2, 1)
        weight += self._distances()
        np.exp(np.minimum(weight, 30, out=weight), out=weight)
        weight /= (weight.reshape(-1, 2 * STRIDE) @ ONES).reshape(len(x), STRIDE, 1)
        seen = weight @ v
        p = (seen.reshape(-1, DEPTH) @ self.out).reshape(len(x), STRIDE, TOPICS)
        p += self.follow.take(x[:, STRIDE:], axis=0)
        np.exp(np.clip(p, -30, 30, out=p), out=p)
        p /= (p.reshape(-1, TOPICS) @ ONES[:TOPICS]).reshape(len(x), STRIDE, 1)
        return p, q, k, v, weight, seen

    def _distances(self) -> np.ndarray:
        """The bias of each input for each prediction by distance; later inputs are masked."""
        return np.where(BACK >= 0, self.bias[BACK], np.float32(-np.inf))

    def train(self, x: np.ndarray, likelihood: np.ndarray, real: np.ndarray, rate: float = 0.15) -> None:
        """One step of AdaGrad on the log-loss of the next words, whose ``likelihood`` under each topic is given."""
        p, q, k, v, weight, seen = self.forward(x)
        share = p * likelihood
        slope = p - share / np.maximum(share.sum(2, keepdims=True), 1e-30)
        slope *= (real / max(1, real.sum()))[:, :, None]
        slope = slope.astype(np.float32)
        flat = slope.reshape(-1, TOPICS)
        d_seen = (flat @ self.out.T).reshape(seen.shape)
        d_weight = d_seen @ v.transpose(0, 2, 1)
        d_score = weight * (d_weight - (weight * d_weight).sum(2, keepdims=True))
        new = x[:, STRIDE:]
        self._step("out", seen.reshape(-1, DEPTH).T @ flat, rate)
        self._step("bias", np.bincount(np.maximum(BACK, 0).ravel(), d_score.sum(0).ravel(), 2 * STRIDE), rate)
        for name, rows, part in (
            ("follow", new, slope), ("query", new, d_score @ k), ("key", x, d_score.transpose(0, 2, 1) @ q), ("value", x, weight.transpose(0, 2, 1) @ d_seen)
        ):
            rows = rows.astype(np.uint16).ravel()  # short numbers sort faster
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            begin = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            which = rows[begin]
            total = np.zeros_like(getattr(self, name))
            total[which] = np.add.reduceat(part.reshape(-1, part.shape[-1])[order], begin, axis=0)
            self._step(name, total, rate)

    def _step(self, name: str, slope: np.ndarray, rate: float) -> None:
        squares = self.squares.setdefault(name, np.full(slope.shape, 1e-8))
        squares += slope**2
        getattr(self, name)[...] -= rate * slope / np.sqrt(squares)

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in self.NAMES]).astype(np.float64)

    def filled(self, numbers: np.ndarray) -> Attention:
        at = 0
        for name in self.NAMES:
            part = getattr(self, name)
            part[...] = numbers[at : at + part.size].reshape(part.shape)
            at += part.size
        return self


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's place in a sorted list, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


@dataclass
class Topics:
    """Natural logs of the frequencies of telling words in each topic, and of the topics themselves."""

    words: np.ndarray
    logs: np.ndarray
    prior: np.ndarray

    def of(self, hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """The most probable topic of each of ``count`` documents."""
        place, known = _found(self.words, hashes)
        score = np.array([np.bincount(rows[known], logs[place[known]], count) for logs in self.logs]).T
        return (score.reshape(count, TOPICS) + self.prior).argmax(1)


@dataclass
class Corpus:
    """What all tasks share: subword statistics, the list of common words by topic, and totals."""

    bucket: np.ndarray  # of each subword among the model's inputs
    spelled: np.ndarray  # share of each subword inside words and at their beginning
    pairs: np.ndarray  # sorted pairs of subwords, with the share of the second after the first
    pair_share: np.ndarray
    rest: np.ndarray  # share left for other subwords after each subword
    stop: np.ndarray  # chance that a word ends with each subword that can end one
    words: np.ndarray  # sorted hashes of listed words
    counts: np.ndarray
    by_topic: np.ndarray
    topic_tokens: np.ndarray
    tokens: int
    distinct: int
    ends: np.ndarray  # documents of each topic
    ends_by_topic: np.ndarray
    new: float  # chance that the next word is a new one

    def spelling(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, encoder: WordIds) -> np.ndarray:
        """The natural log of the chance of each new word. The chances of all words there can be add up to at most 1.

        A word is a chain of subwords that stops. Words that share their
        subwords with others, such as those in capitals of other scripts, and
        words that no chain makes likely, are spelled byte by byte.
        """
        ids, lengths = encoder.spans(texts, starts, ends)
        before = encoder.before(ids, lengths)
        place, known = _found(self.pairs, before * encoder.size + ids)
        single = self.rest[before] * self.spelled[encoder.final[before].astype(int), ids]
        goes_on = np.where(encoder.final & (np.arange(encoder.size) != encoder.start), 1 - self.stop, 1)
        logs = np.log((np.where(known, self.pair_share[place] if len(self.pairs) else 0, 0) + single) * goes_on[before])
        chain = np.full(len(lengths), -np.inf)
        own = (lengths > 0) & _spelled_alone(texts, starts, ends)
        last = np.cumsum(lengths)
        total = np.concatenate([[0], np.cumsum(logs)])
        chain[own] = total[last[own]] - total[(last - lengths)[own]] + np.log(self.stop[ids[last[own] - 1]])
        return np.logaddexp(chain + np.log1p(-BYTEWISE), np.log(BYTEWISE) - (ends - starts + 1) * np.log(257))


def _spelled_alone(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a word's subwords, put together, give exactly that word, and so no other one."""
    unusual = np.concatenate([[0], np.cumsum((texts.data >= 0x80) | (texts.data < 0x21))])
    out = unusual[ends] == unusual[starts]
    raw = texts.data.tobytes()
    for i in np.flatnonzero(~out):
        word = raw[starts[i] : ends[i]].decode()
        out[i] = word == unicodedata.normalize("NFC", word).replace("Σ", "σ").lower() and not regex.search(r"[\s\x00-\x20]", word)
    return out


def _lowered(texts: Texts) -> Texts:
    return Texts(texts.first, LOWER[texts.data], texts.offsets)


def _held_out(ids: pa.Array) -> np.ndarray:
    """Documents kept from training: a tenth, by the checksum of the id as text."""
    return np.array([zlib.crc32(str(i).encode()) % 10 == 0 for i in ids.to_pylist()], bool)


def windows(ids: np.ndarray, lengths: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over documents of the given numbers of subwords and one end each.

    Returns the inputs, the places that follow the last ``STRIDE`` inputs, and
    which of these are real; each place of the documents laid end to end, ends
    included, is real once.
    """
    size = lengths + 1
    first = np.cumsum(size) - size
    stream = np.insert(ids, np.cumsum(lengths), 0)
    document, number = runs(-(-size // STRIDE))
    at = number[:, None] * STRIDE + np.arange(-STRIDE, STRIDE)
    base, most = first[document][:, None], size[document][:, None]
    # The input before place p is the subword at p - 1, or the start.
    x = np.where(at > 0, stream[base + np.clip(at - 1, 0, most - 1)], start)
    new = at[:, STRIDE:]
    return x, base + np.minimum(new, most - 1), new < most


def _telling_words(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the most common words of all training documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~_held_out(batch.column(0))))
            for texts in map(_lowered, text_slices(batch.column(1), 8 << 20)):
                starts, ends, _ = texts.words(NOT_SPACE)
                place, distinct = pd.factorize(texts.hashes(starts, ends))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(np.bincount(place, minlength=len(distinct)))], names=["key", "n"])

    counts = documents.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.sort(counts.orderBy(F.desc("n"), "key").limit(TOPIC_WORDS).toArrow()["key"].to_numpy().view(np.uint64))


def _blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per stored slice: each document's number of distinct telling words, their places in the list and their counts."""
    for batch in batches:
        for size, place, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield np.frombuffer(size, np.int64), np.frombuffer(place, np.uint16), np.frombuffer(n, np.uint32)


def _summed(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums over groups of the given sizes laid end to end; 0 for empty ones."""
    out = np.zeros((len(size), *values.shape[1:]), values.dtype)
    full = size > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(size) - size)[full])
    return out


def _first_topics(counts: DataFrame, words: int) -> np.ndarray:
    """Word counts of one document for each topic: that which the ones before explain worst.

    Documents of few telling words say little and are taken only if there are no others.
    """
    starts = np.zeros((0, words))
    for _ in range(TOPICS):
        unit = starts / np.sqrt((starts**2).sum(1, keepdims=True)).clip(1e-9)

        def worst(batches: Iterator[pa.RecordBatch], unit=unit) -> Iterator[pa.RecordBatch]:
            for size, place, n in _blobs(batches):
                norm = np.sqrt(_summed(n.astype(float) ** 2, size)).clip(1e-9)
                like = (_summed(unit.T[place] * n[:, None], size) / norm[:, None]).max(1, initial=0)
                few = size < START_WORDS
                draw = mixed(_summed(mixed(place.astype(np.uint64) << np.uint64(32) | n), size)).view(np.int64)
                one = np.lexsort((draw, like, few))[0]
                own = slice(size[:one].sum(), size[: one + 1].sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bool(few[one])]), pa.array([like[one]]), pa.array([draw[one]]), pa.array([place[own].tobytes()]), pa.array([n[own].tobytes()])],
                    names=["few", "like", "draw", "place", "n"],
                )

        found = counts.mapInArrow(worst, "few boolean, like double, draw long, place binary, n binary").orderBy("few", "like", "draw").first()
        start = np.zeros((1, words))
        if found:
            start[0, np.frombuffer(found["place"], np.uint16)] = np.frombuffer(found["n"], np.uint32)
        starts = np.concatenate([starts, start])
    return starts


def _topics(documents: DataFrame, rounds: int = 40) -> Topics:
    """Expectation and maximisation for a mixture of word distributions over all training documents.

    Each round is a pass over the documents' counts of telling words. Rounds end
    early once no frequency changes by a hundredth.
    """
    words = _telling_words(documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~_held_out(batch.column(0))))
            for texts in map(_lowered, text_slices(batch.column(1))):
                starts, ends, first = texts.words(NOT_SPACE)
                place, known = _found(words, texts.hashes(starts, ends))
                row = np.repeat(np.arange(len(texts)), np.diff(first))
                pair, n = np.unique(row[known] * TOPIC_WORDS + place[known], return_counts=True)
                size = np.bincount(pair // TOPIC_WORDS, minlength=len(texts))
                parts = size.astype(np.int64), (pair % TOPIC_WORDS).astype(np.uint16), n.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["size", "place", "n"])

    counts = materialize(documents.mapInArrow(count, "size binary, place binary, n binary"))
    seen = _first_topics(counts, len(words)) + 0.1
    topics = Topics(words, np.log(seen / seen.sum(1, keepdims=True)), np.full(TOPICS, -np.log(TOPICS)))
    for _ in range(rounds if len(words) else 0):

        def expect(batches: Iterator[pa.RecordBatch], topics=topics) -> Iterator[pa.RecordBatch]:
            # The last column counts documents.
            total = np.zeros((TOPICS, len(words) + 1))
            for size, place, n in _blobs(batches):
                score = _summed(topics.logs.T[place] * n[:, None], size) + topics.prior
                part = np.exp(score - score.max(1, keepdims=True))
                part /= part.sum(1, keepdims=True)
                total[:, -1] += part.sum(0)
                for topic, weight in zip(total, np.repeat(part, size, axis=0).T, strict=True):
                    topic[:-1] += np.bincount(place, weight * n, len(words))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

        sums = counts.mapInArrow(expect, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")
        total = sums["value"].to_numpy().reshape(TOPICS, -1)
        seen, documents_of = total[:, :-1] + 0.1, total[:, -1]
        before = topics.logs
        topics = Topics(words, np.log(seen / seen.sum(1, keepdims=True)), np.log((documents_of + 1) / (documents_of.sum() + TOPICS)))
        if np.abs(topics.logs - before).max() < 0.01:
            break
    return topics


def _word_counts(documents: DataFrame, topics) -> DataFrame:
    """Count every word of the training documents by topic, and their ends as the word of no letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~_held_out(batch.column(0))))
            for texts in map(_lowered, text_slices(batch.column(1), 8 << 20)):
                starts, ends, first = texts.words(NOT_SPACE)
                hashes = texts.hashes(starts, ends)
                row = np.repeat(np.arange(len(texts)), np.diff(first))
                topic = topics.value.of(hashes, row, len(texts))
                place, distinct = pd.factorize(hashes)
                one = np.zeros(len(distinct), np.int64)
                one[place] = np.arange(len(place))
                raw = texts.data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
                times = np.bincount(place * TOPICS + topic[row], minlength=len(distinct) * TOPICS).reshape(-1, TOPICS)
                times = np.concatenate([times, [np.bincount(topic, minlength=TOPICS)]])
                yield pa.RecordBatch.from_arrays([pa.array([*words, b""], pa.binary()), *map(pa.array, np.ascontiguousarray(times.T))], names=["word", *TIMES])

    counts = documents.mapInArrow(count, f"word binary, {', '.join(f'{t} long' for t in TIMES)}")
    return counts.groupBy("word").agg(*(F.sum(t).alias(t) for t in TIMES))


def _commonest(table: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``: whole levels of frequency, as many as fit into ``most`` rows."""
    level = F.floor(F.log2("n") * 8)
    least, rows = None, 0
    for band in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        rows += band["count"]
        if rows > most:
            break
        least = band["level"]
    return table.where(level >= least) if least is not None else table.limit(0)


def _gather(counts: DataFrame, file) -> tuple[Corpus, DataFrame]:
    """Subword statistics, the word list and totals from the word counts; and the counts by word hash."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(file.value)
        for batch in batches:
            for texts in text_slices(batch.column(0).cast(pa.string())):
                ids, lengths = encoder.spans(texts, texts.offsets[:-1], texts.offsets[1:])
                before = encoder.before(ids, lengths)
                pair, n = np.unique(before * encoder.size + ids, return_counts=True)
                first, second = pair // encoder.size, pair % encoder.size
                yield pa.RecordBatch.from_arrays([*map(pa.array, (first, second, encoder.final[first].astype(np.int64), n))], names=["first", "second", "begins", "n"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0).cast(pa.string())):
                key = texts.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)
                own = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.diff(texts.offsets) == 0), *own.columns[1:]], names=["key", "end", *TIMES])

    counts = materialize(counts)
    # Each distinct word weighs the same here: common words are listed and need no spelling.
    pairs = counts.select("word").mapInArrow(spelled, "first long, second long, begins long, n long")
    pairs = materialize(pairs.groupBy("first", "second", "begins").agg(F.sum("n").alias("n")))
    encoder = WordIds(file.value)
    single = np.full((2, encoder.size), 0.01)
    table = pairs.groupBy("begins", "second").agg(F.sum("n").alias("n")).toArrow()
    single[table["begins"].to_numpy(), table["second"].to_numpy()] += table["n"].to_numpy()
    after = np.zeros((2, encoder.size))
    table = pairs.groupBy("first").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    after[:, table["first"].to_numpy()] = table["n"].to_numpy(), table["kinds"].to_numpy()
    seen, kinds = after
    times = single.sum(0) - 0.02  # each subword in all words; what nothing follows ends a word
    stop = (np.maximum(times - np.where(np.arange(encoder.size) == encoder.start, 0, seen), 0) + 0.5) / (times + 1)
    table = _commonest(pairs, LISTED_PAIRS).toArrow()
    first = table["first"].to_numpy()
    pair = first * encoder.size + table["second"].to_numpy()
    order = np.argsort(pair)

    words = counts.mapInArrow(hashed, f"key long, end boolean, {', '.join(f'{t} long' for t in TIMES)}").withColumn("n", sum(F.col(t) for t in TIMES))
    row = words.agg(F.count("*"), F.count(F.when(F.col("n") == 1, 1)), *(F.sum(t) for t in TIMES), *(F.sum(F.when(F.col("end"), F.col(t))) for t in TIMES)).first()
    by_topic = np.array([x or 0 for x in row[2 : 2 + TOPICS]], np.int64)
    words = words.where("not end and n > 0")
    common = _commonest(words, LISTED_WORDS).toArrow()
    place = np.argsort(common["key"].to_numpy().view(np.uint64))
    bucket = np.full(encoder.size, INPUTS - 1)
    bucket[np.argsort(-single.sum(0), kind="stable")[: INPUTS - 1]] = np.arange(INPUTS - 1)
    tokens = int(by_topic.sum())
    return Corpus(
        bucket=bucket, spelled=single / single.sum(1, keepdims=True), pairs=pair[order], pair_share=(table["n"].to_numpy() / (seen + kinds)[first])[order],
        rest=np.where(seen > 0, kinds / np.maximum(seen + kinds, 1), 1.0), stop=stop, words=common["key"].to_numpy().view(np.uint64)[place], counts=common["n"].to_numpy()[place],
        by_topic=np.array([common[t].to_numpy() for t in TIMES]).T[place] / np.maximum(by_topic, 1), topic_tokens=np.maximum(by_topic, 1), tokens=tokens,
        distinct=row[0] - (tokens == 0),
        ends=np.array([x or 0 for x in row[2 + TOPICS :]]), ends_by_topic=np.array([x or 0 for x in row[2 + TOPICS :]]) / np.maximum(by_topic, 1),
        new=min(0.5, max(0.01, row[1] / max(1, tokens))),
    ), words.select("key", "n", *TIMES)


def _next_words(texts: Texts, words: tuple[np.ndarray, np.ndarray], row: np.ndarray, encoder: WordIds, corpus: Corpus) -> tuple[np.ndarray, ...]:
    """Windows over the given words, and what the topics say about each word and end.

    Returns the windows' inputs, the places that they predict, which of these
    are real, the places of words and of ends, the likelihood of each word under
    each topic, an array for that of whatever starts at each place (filled for
    ends), and each word's hash, its place in the word list, whether it is there,
    and the natural log of its likelihood as a new word.
    """
    starts, ends = words
    ids, lengths = encoder.spans(texts, starts, ends)
    size = np.bincount(row, lengths, len(texts)).astype(np.int64)
    x, place, real = windows(ids, size, encoder.start)
    # The likelihood depends on the word alone: each distinct one is looked up and spelled once.
    hashes = texts.hashes(starts, ends)
    which, distinct = pd.factorize(hashes)
    one = np.zeros(len(distinct), np.int64)
    one[which] = np.arange(len(which))
    found, known = _found(corpus.words, distinct)
    new_end = 1 / (corpus.tokens + 2)  # of the chance of something new, what goes to an end
    spelled = corpus.spelling(texts, starts[one], ends[one], encoder) + np.log(corpus.new * (1 - new_end))
    likely = np.exp(spelled)[:, None] + np.zeros(TOPICS)
    likely[known] += (1 - corpus.new) * corpus.by_topic[found[known]]
    word_at = np.cumsum(lengths) - lengths + row
    end_at = np.cumsum(size + 1) - 1
    likelihood = np.zeros((int((size + 1).sum()), TOPICS))
    likelihood[end_at] = (1 - corpus.new) * corpus.ends_by_topic + corpus.new * new_end
    return corpus.bucket[x], place, real, word_at, end_at, likely.take(which, axis=0), likelihood, (hashes, found[which], known[which], spelled[which])


def _trained(documents: DataFrame, file, corpus) -> Attention:
    """Train in every task from the same start and average the parameters."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shared, model, steps = WordIds(file.value), corpus.value, Attention.new(), 0
        for batch in batches:
            batch = batch.filter(pa.array(~_held_out(batch.column(0))))
            for texts in map(_lowered, text_slices(batch.column(1))):
                starts, ends, first = texts.words(NOT_SPACE)
                row = np.repeat(np.arange(len(texts)), np.diff(first))
                x, place, real, word_at, _, likely, likelihood, _ = _next_words(texts, (starts, ends), row, encoder, shared)
                likelihood[word_at] = likely
                order = np.random.default_rng(len(x)).permutation(len(x))
                for at in range(0, len(x), BATCH):
                    some = order[at : at + BATCH]
                    next_ones = likelihood[place[some]]
                    model.train(x[some], next_ones, real[some] & (next_ones[:, :, 0] > 0))
                    steps += 1
        if steps:
            numbers = model.flat()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(numbers))), pa.array(numbers * steps), pa.array(np.full(len(numbers), steps))], names=["place", "value", "steps"]
            )

    found = documents.mapInArrow(train, "place long, value double, steps long").groupBy("place").agg((F.sum("value") / F.sum("steps")).alias("value"))
    table = found.toArrow().sort_by("place")
    return Attention.new().filled(table["value"].to_numpy()) if table.num_rows else Attention.new()


def text_scores(documents: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under the model, beside that of a smoothed word count model.

    Texts are words between ASCII white space, with ASCII letters in lower case,
    and one end. A tenth of the documents, by a checksum of the id, is held out
    from all learning (``held_out``). Returns the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. A null text is empty, its end alone. Rows with
    equal ids are scored one by one; other columns are not read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    file = vocabulary(spark, vocabulary_path)
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    topics = spark.sparkContext.broadcast(_topics(rows))
    gathered, counts = _gather(_word_counts(rows, topics), file)
    corpus = spark.sparkContext.broadcast(gathered)
    model = spark.sparkContext.broadcast(_trained(rows, file, corpus))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shared, attention = WordIds(file.value), corpus.value, model.value
        total = shared.tokens + 0.1 * (shared.distinct + 1)
        listed = np.log10((shared.counts + 0.1) / total)
        base_end = np.log10((shared.ends.sum() + 0.1) / total)
        for batch in batches:
            held_out = _held_out(batch.column(0))
            for texts in map(_lowered, text_slices(batch.column(1))):
                starts, ends, first = texts.words(NOT_SPACE)
                count, size = len(texts), np.diff(first)
                row = np.repeat(np.arange(count), size)
                x, place, real, word_at, end_at, likely, likelihood, (hashes, found, known, spelled) = _next_words(texts, (starts, ends), row, encoder, shared)
                # The last row takes what windows predict beyond their document.
                topic = np.zeros((len(likelihood) + 1, TOPICS), np.float32)
                place = np.where(real, place, len(likelihood))
                for at in range(0, len(x), BATCH):
                    part = slice(at, at + BATCH)
                    topic[place[part]] = attention.forward(x[part])[0]
                whole = np.zeros(len(hashes))
                whole[known] = np.log10(np.einsum("ij,ij->i", topic[word_at[known]], likely[known]))
                ending = np.log10((topic[end_at] * likelihood[end_at]).sum(1))
                base = np.where(known, listed[found], 0) if len(listed) else np.zeros(len(hashes))
                # Words that are not listed wait for their counts, with their spelling and the topics expected there.
                others = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=count))])
                waiting = pa.StructArray.from_arrays(
                    [pa.array(hashes[~known].view(np.int64)), pa.array(spelled[~known] / np.log(10)), *map(pa.array, np.ascontiguousarray(topic[word_at[~known]].T))],
                    names=["key", "spelled", *EXPECTED],
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, count), pa.array(held_out[texts.first : texts.first + count]), pa.array(size + 1),
                     pa.array(np.bincount(row, known, count).astype(np.int64) + int(shared.tokens > 0)),
                     pa.array(np.bincount(row, base, count) + base_end), pa.array(np.bincount(row, whole, count) + ending),
                     pa.ListArray.from_arrays(pa.array(others, pa.int32()), waiting)],
                    names=[id_col, "held_out", "n_tokens", "known", "base", "score", "others"],
                )

    id_type = documents.schema[id_col].dataType.simpleString()
    waiting = f"array<struct<key:long,spelled:double,{','.join(f'{p}:float' for p in EXPECTED)}>>"
    scored = rows.mapInArrow(score, f"`{id_col}` {id_type}, held_out boolean, n_tokens long, known long, base double, score double, others {waiting}")
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    total = gathered.tokens + 0.1 * (gathered.distinct + 1)
    seen = sum(F.col(p) * F.col(t) * float((1 - gathered.new) / n) for p, t, n in zip(EXPECTED, TIMES, gathered.topic_tokens, strict=True))
    others = scored.select("_row", F.inline("others")).join(counts, "key", "left").groupBy("_row").agg(
        F.count("n").alias("more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(total))).alias("rest"),
        # The spelling of a long word can be too unlikely for a double, but not its log.
        F.sum(F.when(seen > 0, F.log10(F.pow(F.lit(10.0), "spelled") + seen)).otherwise(F.col("spelled"))).alias("rest_score"),
    )
    return scored.drop("others").join(others, "_row", "left").select(
        id_col, "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(gathered.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"),
    )
