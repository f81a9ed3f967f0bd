"""Score a text column from spans an external model already produced.

No model runs: stored spans are reduced to each row's best score per entity
type, joined to the rows whose text is not null, and summarised exactly like
a profile of that column over all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.operators.detectors import RESULT_TYPE, SCORE_TYPE
from piilens.operators.scoring import entity_aggregates, sort_summary, summary


def profile_from_spans(
    rows: DataFrame,
    spans: DataFrame,
    key: tuple[str, str, str, str],
    id_col: str,
    text_col: str = "body",
) -> DataFrame:
    """Summary of ``rows.text_col`` from normalised ``spans`` (``id_col, entity_type, score``).

    Spans are first reduced to at most one row per id and entity type, so the
    join moves a few small rows per id; spans of rows with a null text are
    dropped by the join.
    """
    best = spans.groupBy(id_col, "entity_type").agg(F.max(F.col("score").cast(SCORE_TYPE)).alias("score"))
    per_row = best.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("entity_type", "score"))).alias("results")
    )
    cells = rows.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("string_value"))
    joined = cells.join(per_row, id_col, "left")
    catalog, schema, table, column = key
    cells = joined.select(
        F.lit(catalog).alias("table_catalog"),
        F.lit(schema).alias("table_schema"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("").alias("string_value"),
        F.coalesce(F.col("results"), F.array().cast(RESULT_TYPE)).alias("results"),
    )
    return sort_summary(summary(entity_aggregates(cells)))
