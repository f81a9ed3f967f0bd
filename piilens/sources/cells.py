"""Melt tables into cells: one row per (sampled) row and top-level string column.

A cell is ``table_catalog, table_schema, table_name, column_name,
string_value``. Cells carry no row identity: repeated rows give repeated cells.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.session import materialize
from piilens.sources.catalog import TableRef, quote, read_table, resolve_tables, string_columns

KEY = ["table_catalog", "table_schema", "table_name", "column_name"]
CELL_COLUMNS = KEY + ["string_value"]
CELL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CELL_COLUMNS])
SAMPLE_SIZE = 100
_HASHED_TYPES = (T.StringType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)


#: A table with more splits than this is narrowed to its lowest digests before they are ranked.
RANKED_SPLITS = 1000


def row_digest(schema: T.StructType) -> Column:
    """Lower-case hex MD5 of the row's integer and string values joined with ``|`` in schema order, nulls left out."""
    hashed = [quote(f.name) for f in schema.fields if isinstance(f.dataType, _HASHED_TYPES)]
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in hashed]))


def sample_order(schema: T.StructType) -> list[Column]:
    """Sort keys of the deterministic sample.

    First the row's digest, then the string columns ascending with nulls first.
    """
    strings = [F.col(quote(name)).asc_nulls_first() for name, _ in string_columns(schema)]
    return [row_digest(schema).asc()] + strings


def sample_rows(df: DataFrame, sample_size: int | None, ranked_splits: int = RANKED_SPLITS) -> DataFrame:
    """The first ``sample_size`` rows in the sample order, or every row for ``None``.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``sample_size`` rows, so no table is sorted as a whole. One task merges
    these. For a table of more than ``ranked_splits`` splits that would be too
    many, so only rows with digests below a cutoff are ranked: digests are
    even, so the cutoff follows from the row count. Should repeated rows leave
    too few, the cutoff is raised. The result is the same either way.
    """
    if sample_size is None:
        return df
    order, size = sample_order(df.schema), int(sample_size)
    if df.rdd.getNumPartitions() > ranked_splits:
        rows = df.count()
        share = (2 * size + 100) / max(rows, 1)
        while share < 1:
            low = row_digest(df.schema) < F.lit(f"{int(share * 16**12):012x}")
            found = materialize(df.where(low).orderBy(*order).limit(size))
            if found.count() == size:
                return found
            share *= 8
    return df.orderBy(*order).limit(size)


def melt_strings(df: DataFrame, ref: TableRef, keep: Iterable[str] = ()) -> DataFrame | None:
    """Cells of ``df``'s top-level string columns, nulls kept; ``None`` without any. Columns ``keep`` come first."""
    cols = [name for name, _ in string_columns(df.schema)]
    if not cols:
        return None
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("string").alias("string_value"))
            for c in cols
        ]
    )
    return df.select(
        *map(quote, keep),
        F.lit(ref.catalog).alias("table_catalog"),
        F.lit(ref.schema).alias("table_schema"),
        F.lit(ref.table).alias("table_name"),
        F.inline(pairs),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame | None:
    """Stack frames of one schema as a balanced tree of unions, keeping duplicates."""
    frames = list(frames)
    if not frames:
        return None
    while len(frames) > 1:
        paired = [frames[i].unionByName(frames[i + 1]) for i in range(0, len(frames) - 1, 2)]
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]


def table_cells(spark: SparkSession, ref: TableRef, sample_size: int | None) -> DataFrame | None:
    df = read_table(spark, ref)
    cols = [quote(name) for name, _ in string_columns(df.schema)]
    if not cols:
        return None
    if sample_size is not None:
        used = [f.name for f in df.schema.fields if isinstance(f.dataType, _HASHED_TYPES) or quote(f.name) in cols]
        df = sample_rows(df.select(*map(quote, used)), sample_size)
    return melt_strings(df, ref)


def empty_cells(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CELL_SCHEMA)


def unpivot_strings(spark: SparkSession, pattern: str, tables: list[TableRef] | None = None) -> DataFrame:
    """Every row of every matching table as cells, for full scans (lazy, not stored)."""
    refs = resolve_tables(spark, pattern) if tables is None else tables
    cells = union_all(c for c in (table_cells(spark, r, None) for r in refs) if c is not None)
    return cells if cells is not None else empty_cells(spark)


def sample_cells(
    spark: SparkSession,
    pattern: str,
    sample_size: int | None = SAMPLE_SIZE,
    tables: list[TableRef] | None = None,
    batch_size: int = 64,
    partitions: int | None = None,
) -> DataFrame:
    """Sampled cells of every matching table, computed once and stored.

    Tables are sampled in batches of ``batch_size``; each batch is written to
    the reliable checkpoint folder so that thousands of tables never build one
    huge plan, and the stored cells are spread over ``partitions`` tasks so
    that detection does not run in the single task a top-k ends in.
    """
    refs = resolve_tables(spark, pattern) if tables is None else tables
    parts = partitions or spark.sparkContext.defaultParallelism
    stored = []
    for start in range(0, len(refs), batch_size):
        batch = [table_cells(spark, r, sample_size) for r in refs[start : start + batch_size]]
        cells = union_all(c for c in batch if c is not None)
        if cells is not None:
            stored.append(materialize(cells.repartition(parts)))
    cells = union_all(stored)
    return cells if cells is not None else empty_cells(spark)


def context_text(table_name: Column, column_name: Column, value: Column) -> Column:
    """``<table> <column>: <value>``; null when the value is null."""
    return F.concat(table_name, F.lit(" "), column_name, F.lit(": "), value)


def with_context_text(cells: DataFrame) -> DataFrame:
    return cells.withColumn("text", context_text(F.col("table_name"), F.col("column_name"), F.col("string_value")))


def sampled_rows_count(cells: DataFrame) -> DataFrame:
    """Non-null cells per column: the denominator of column scores."""
    return cells.groupBy(*KEY).agg(F.count("string_value").alias("sampled_rows_count"))


def column_value_stats(cells: DataFrame) -> DataFrame:
    """Cells, non-null values and exact distinct non-null values per column."""
    return cells.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.count("string_value").alias("value_count"),
        F.countDistinct("string_value").alias("distinct_count"),
    )


def column_distinct_estimate(cells: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column.

    Sketches merge map-side, so only one small sketch per column and task is
    shuffled; with ``rsd=0.02`` estimates stay well inside 10%.
    """
    return cells.groupBy(*KEY).agg(
        F.approx_count_distinct("string_value", rsd).cast("double").alias("distinct_estimate")
    )


def distinct_values(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; null is one row."""
    return spark.table(table).select(F.col(quote(column)).alias("value")).distinct()


def preview_rows(spark: SparkSession, table: str, n: int = 20) -> DataFrame:
    """Up to ``n`` whole rows of a table, all columns unchanged."""
    return spark.table(table).limit(int(n))
