"""Group the spelling variants of a corpus's words by exact one-letter neighbours.

Two words differ by one letter exactly if both are ``before + rest`` around one
place: the same letters before it and the same after it, with a letter changed,
inserted or left out between. The vocabulary is laid out as two tries, one read
forwards and one backwards, and their nodes are numbered; so "before" and
"after" become two integers, and neighbours are found by an equal pair.

Only nodes that two words or more pass through are numbered: a pair with any
other node has nobody to meet. Around one place there are no more words than
the alphabet has letters, so no pair gathers an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.session import materialize, ship_package

#: Prefixes up to this length are numbered by their letters, longer ones by the task that holds their words.
SPELLED = 3
NODES = "word string, n long, nodes array<long>"


def _node_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the trie nodes of sorted words; ``nodes[i]`` is the node after i letters, as far as other words share it.

    Words arrive sorted, so the words of a node are neighbours and only the
    previous word's path has to be kept. All words that share more than
    ``SPELLED`` letters are in one task.
    """
    task, made = TaskContext.get().partitionId() + 1, 0
    before: tuple[str, str, int, list[int], int] | None = None  # key, word, n, path, letters shared with the word before
    rows: list[tuple[str, int, list[int]]] = []

    def flush() -> pa.RecordBatch:
        words, counts, nodes = zip(*rows) if rows else ((), (), ())
        rows.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(counts, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))], ["word", "n", "nodes"]
        )

    for batch in batches:
        for key, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            shared = 0
            if before:
                last, most = before[0], min(len(before[0]), len(key))
                while shared < most and key[shared] == last[shared]:
                    shared += 1
                # A short path is shared with words of other tasks too, so it always stays.
                rows.append((before[1], before[2], before[3][: max(before[4], shared, SPELLED) + 1]))
            path = before[3][: shared + 1] if before else [0]
            for depth in range(len(path), len(key) + 1):
                if depth <= SPELLED:
                    path.append(path[-1] * 0x110000 + ord(key[depth - 1]) + 1)
                else:
                    made += 1
                    path.append(-(task << 40) - made)
            before = (key, word, n, path, shared)
        yield flush()
    if before:
        rows.append((before[1], before[2], before[3][: max(before[4], SPELLED) + 1]))
    yield flush()


def _numbered(words: DataFrame, reverse: bool) -> DataFrame:
    """``word, n, nodes`` of the trie of the words, or of the words read backwards."""
    spelled = F.reverse("word") if reverse else F.col("word")
    tasks = words.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = words.select(spelled.alias("key"), "word", "n").repartition(int(tasks), F.substring("key", 1, SPELLED + 1))
    return dealt.sortWithinPartitions("key").mapInArrow(_node_numbers, NODES)


def _places(words: DataFrame) -> DataFrame:
    """One row per word and place: the nodes ``before`` and ``after`` it, and what the word has there.

    ``whole`` says that nothing of the word stands between the nodes. ``first`` is
    false for a letter that repeats the one before it: leaving out either gives
    the same word, which should count once.
    """
    size = F.length("word")
    node = lambda nodes, depth: F.get(F.col(nodes), depth)
    place = lambda i, after, whole, first: F.struct(
        node("heads", i).alias("before"), node("tails", after).alias("after"), F.lit(whole).alias("whole"), first.alias("first")
    )
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    with_letter = F.transform(F.sequence(F.lit(0), size - 1), lambda i: place(i, size - i - 1, False, (i == 0) | (letter(i) != letter(i - 1))))
    between = F.transform(F.sequence(F.lit(0), size), lambda i: place(i, size - i, True, F.lit(True)))
    heads = _numbered(words, False).withColumnRenamed("nodes", "heads")
    tails = _numbered(words, True).select("word", F.col("nodes").alias("tails"))
    both = F.filter(F.concat(with_letter, between), lambda p: p["before"].isNotNull() & p["after"].isNotNull())
    return heads.join(tails, "word").select("word", "n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best``: for each distinct word, how many others differ by one letter and the commonest of them.

    ``words`` has distinct, non-empty ``word`` and its count ``n``. ``best`` is
    ``struct<order, word>`` with ``order = -n``; ties go to the word first in
    code-point order. It is null for a word without neighbours.
    """
    ship_package(words.sparkSession)
    member = F.struct((-F.col("n")).alias("order"), "word", "whole", "first")
    met = _places(words).groupBy("before", "after").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    near = lambda a, b: (a["word"] != b["word"]) & F.when(a["whole"], b["first"]).when(b["whole"], a["first"]).otherwise(True)
    pairs = met.select(F.explode(F.transform("members", lambda a: F.struct(
        a["word"].alias("word"), F.transform(F.filter("members", lambda b: near(a, b)), lambda b: F.struct(b["order"], b["word"])).alias("others")
    ))).alias("m"))
    found = pairs.select("m.word", F.lit(None).cast("long").alias("n"), F.size("m.others").cast("long").alias("n_near"), F.array_min("m.others").alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return alone.unionAll(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last of each word's chain of forms. Counts grow along a chain, so it has an end."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:  # each pass doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def corpus_words(documents: DataFrame, least_letters: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``word`` of every run of ``least_letters`` or more Latin letters in the texts; only A to Z become lower case.

    A null text has none. Repeated rows count each time.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}+"), F.lit(0))
    capitals = "".join(map(chr, range(65, 91)))
    return documents.select(F.col(id_col), F.explode(runs).alias("word")).withColumn("word", F.translate("word", capitals, capitals.lower()))


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """For every word of a corpus, the much commoner word that it is probably a misspelling of.

    ``words`` has one row per occurrence in column ``word``; other columns are
    not read, null and shorter words are left out, and so are words with fewer
    than ``least_count`` occurrences. Returns one row per distinct word: ``n``
    occurrences, ``n_near`` words that differ by one inserted, deleted or
    replaced letter, ``form`` (the near word with the most occurrences, ties to
    the first in code-point order, if it has ``ratio`` times as many or more;
    else null), ``form_n`` and ``root``, the end of the chain of forms or the
    word itself. An empty table gives no rows.
    """
    counted = words.where(F.length("word") >= max(least_letters, 1)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    near = near_words(materialize(counted))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    formed = materialize(near.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
