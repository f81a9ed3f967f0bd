"""Pack documents into training sequences of bounded length with little padding.

Documents are cut at the sequence length; the lengths of the pieces form a
histogram of at most ``length`` bins. Shortest-pack-first works on that
histogram alone: lengths are placed longest first, each into the pack with the
most room, as counts of equal packs. The resulting patterns are joined back to
the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.llm.subwords import WordIds, vocabulary
from piilens.llm.text import runs, text_slices
from piilens.session import scratch_path, ship_package

#: Pieces of one length that one task ranks, about.
RANKED_TOGETHER = 10_000


def token_pieces(
    documents: DataFrame, length: int = 4096, end_id: int = 2, vocabulary_path: str | None = None,
    id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Encode whole documents, close each with ``end_id`` and cut it into pieces of up to ``length`` ids.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit
    numbers; ``keep_ids`` adds the ids themselves. A null or empty text is the
    end id alone. The vocabulary's control tokens written out in a text get
    their own ids.
    """
    spark = documents.sparkSession
    ship_package(spark)
    file = vocabulary(spark, vocabulary_path)
    rows = documents.select(F.col(id_col), F.col(text_col).alias("_text"))
    fields = [rows.schema[0], *(T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens"))]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(file.value, control=True)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, counts = words.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                row, piece = runs(-(-counts // length))
                start = piece * length
                size = np.minimum(counts[row] - start, length)
                at = (np.cumsum(counts) - counts)[row] + start
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist(), strict=True)]
                out = [batch.column(0).take(pa.array(texts.first + row)), *map(pa.array, (start, size, np.array(sums, np.int64), counts[row]))]
                if keep_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.concatenate([at, [len(ids)]]), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(out, names=[f.name for f in fields])

    return rows.mapInArrow(cut, T.StructType(fields))


def shortest_pack_first(histogram: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths with the number of packs that follow each."""
    packs: list[tuple[int, int, int, list[int]]] = []  # minus the room left, a tie-breaker, packs, lengths
    made = 0

    def add(room: int, count: int, pattern: list[int]) -> None:
        nonlocal made
        made += 1
        heapq.heappush(packs, (-room, made, count, pattern))

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if packs and -packs[0][0] >= size:
                room, _, count, pattern = heapq.heappop(packs)
                if count > left:
                    add(-room, count - left, pattern)
                add(-room - size, min(count, left), [*pattern, size])
                left -= min(count, left)
                continue
            each = length // size  # no pack has room: new ones fill up one after the other
            if left >= each:
                add(length - each * size, left // each, [size] * each)
            if left % each:
                add(length - left % each * size, 1, [size] * (left % each))
            left = 0
    return [(count, pattern) for _, _, count, pattern in packs]


def _slots(patterns: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """One row for each place in a pattern: which ranks of its length go there."""
    rows, sequence, taken = [], 0, {}
    for count, pattern in patterns:
        offset = 0
        for size in pattern:
            rows.append((size, taken.get(size, 0), sequence, offset))
            taken[size] = taken.get(size, 0) + count
            offset += size
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pack(pieces: DataFrame, length: int = 4096, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, each at most ``length`` long.

    Every piece gets one place; the pieces of a sequence follow each other
    without gaps from offset 0. An empty table gives an empty result. Other
    columns stay, whatever their names.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    # Stored as compressed columns, since pieces may carry their ids.
    path = scratch_path(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(_slots(shortest_pack_first(histogram, length)))
    parts = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    # A common length is ranked in parts; each part goes on from where the one before ended.
    part = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int").alias("part")
    before = pieces.select("length", part).groupBy("length", "part").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    )
    dealt = pieces.select(F.struct("*").alias("piece"), "length", part)
    place_in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy(*(F.col("piece")[c] for c in order))) - 1
    ranked = dealt.withColumn("rank", place_in_part).join(before.drop("n"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes, ranks):
        import pandas as pd

        table = slots.value
        key = (table["length"].astype(np.uint64) << np.uint64(44)) + table["rank"].astype(np.uint64)
        asked = (sizes.to_numpy().astype(np.uint64) << np.uint64(44)) + ranks.to_numpy().astype(np.uint64)
        at = np.searchsorted(key, asked, side="right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"][at] + ranks.to_numpy() - table["rank"][at], "offset": table["offset"][at]})

    return ranked.withColumn("place", place("length", "rank")).select("piece.*", "place.sequence_id", "place.offset")
