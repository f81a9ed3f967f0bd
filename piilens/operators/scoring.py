"""From per-cell results to column scores, review bands and sorted reports.

Cell scores are ``decimal(3,2)`` and their sums exact decimals, so every band
edge compares exactly; only the reported ``score`` is a double.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piilens.operators.detectors import SCORE_TYPE
from piilens.sources.cells import KEY

SUMMARY_COLUMNS = KEY + ["entity_type", "score", "max_score"]
SUMMARY_ORDER = ["table_name", "column_name", "entity_type", "table_catalog", "table_schema"]
SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY + ["entity_type"]]
    + [T.StructField("score", T.DoubleType()), T.StructField("max_score", T.DoubleType())]
)


def detections(cells: DataFrame, results: str = "results") -> DataFrame:
    """One row per cell and entity type found: ``KEY, string_value, entity_type, score``."""
    found = cells.select(*KEY, "string_value", F.inline_outer(F.col(results)))
    return found.where(F.col("entity_type").isNotNull())


def mergeable_aggregates(
    cells: DataFrame, results: str = "results", weight: str | None = None, counted: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Per column and entity type: hits, best score and exact score sum; a null type counts the non-null cells.

    One pass over the cells: every non-null cell also emits a counting entry
    with a null entity type, so the same partial aggregation gives both the
    per-type sums and the column's non-null cell count. Only one small row
    per column and type leaves each task. ``weight`` names a column of cell
    multiplicities (distinct values with their counts); it defaults to 1.
    ``counted`` names a yes-or-no field of the results whose hits are counted
    as ``<counted>_count``. With more columns in ``by``, such as the data file,
    their parts can be merged later (:func:`merged_aggregates`).
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    flag = [F.lit(None).cast("boolean").alias(counted)] if counted else []
    counter = F.array(F.struct(F.lit(None).cast("string").alias("entity_type"), F.lit(None).cast(SCORE_TYPE).alias("score"), *flag))
    exploded = cells.where(F.col("string_value").isNotNull()).select(
        *by, *KEY, w.alias("_w"), F.inline_outer(F.concat(F.col(results), counter))
    )
    return exploded.groupBy(*by, *KEY, "entity_type").agg(
        F.sum("_w").alias("value_count"),
        F.max("score").alias("max_dec"),
        F.sum(F.col("score") * F.col("_w")).alias("sum_dec"),
        *([F.sum(F.when(F.col(counted), F.col("_w")).otherwise(0)).alias(f"{counted}_count")] if counted else []),
    )


def merged_aggregates(parts: DataFrame) -> DataFrame:
    """One aggregate per column and type from those of parts of the cells."""
    return parts.groupBy(*KEY, "entity_type").agg(
        F.sum("value_count").alias("value_count"), F.max("max_dec").alias("max_dec"), F.sum("sum_dec").alias("sum_dec")
    )


def with_denominators(aggs: DataFrame) -> DataFrame:
    """Moves each column's count of non-null cells from its row without a type to the other rows."""
    by_column = Window.partitionBy(*KEY)
    counted = F.max(F.when(F.col("entity_type").isNull(), F.col("value_count"))).over(by_column)
    return aggs.withColumn("sampled_rows_count", counted).where(F.col("entity_type").isNotNull())


def entity_aggregates(
    cells: DataFrame, results: str = "results", weight: str | None = None, counted: str | None = None
) -> DataFrame:
    """Per column and entity type: hits, best score, exact score sum and denominator, from one pass over the cells."""
    return with_denominators(mergeable_aggregates(cells, results, weight, counted))


def with_scores(aggs: DataFrame) -> DataFrame:
    """Adds ``score = sum_score / sampled_rows_count`` and double-typed report columns."""
    return (
        aggs.withColumn("score", F.col("sum_dec").cast("double") / F.col("sampled_rows_count"))
        .withColumn("max_score", F.col("max_dec").cast("double"))
        .withColumn("sum_score", F.col("sum_dec").cast("double"))
    )


def in_review_band(lo: str = "0.1", hi: str = "0.8", max_floor: str = "0.5") -> Column:
    """``max_score > max_floor`` and ``lo < score < hi``, compared exactly on decimals."""
    n = F.col("sampled_rows_count")
    return (
        (F.col("max_dec") > F.lit(Decimal(max_floor)))
        & (F.col("sum_dec") > F.lit(Decimal(lo)) * n)
        & (F.col("sum_dec") < F.lit(Decimal(hi)) * n)
    )


def summary(aggs: DataFrame) -> DataFrame:
    """The report columns: ``KEY, entity_type, score, max_score``."""
    return with_scores(aggs).select(*SUMMARY_COLUMNS)


def sort_summary(df: DataFrame) -> DataFrame:
    """Table, column and entity type ascending; catalog and schema break ties."""
    return df.orderBy(*SUMMARY_ORDER)


def aggregate_report(aggs: DataFrame) -> DataFrame:
    """All aggregate columns, as the long report shows them."""
    return with_scores(aggs).select(
        *KEY, "entity_type", "value_count", "max_score", "sum_score", "sampled_rows_count", "score"
    )
