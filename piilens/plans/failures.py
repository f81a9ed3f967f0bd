"""Keep a scan alive when one cell's analysis fails, and count the failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.plans.profiles import analysis_text
from piilens.plans.spans import tagged
from piilens.sources.cells import KEY


def failures_per_column(cells: DataFrame, factory, text_mode: str = "context") -> DataFrame:
    """Per column: non-null cells, cells analysed, cells whose analysis failed, and one error message."""
    t = tagged(cells.withColumn("text", analysis_text(cells, text_mode)), "text", factory)
    failed = F.col("tagged.error").isNotNull()
    return t.groupBy(*KEY).agg(
        F.count("string_value").alias("value_count"),
        F.count(F.when(F.col("string_value").isNotNull() & ~failed, 1)).alias("analysed_count"),
        F.count(F.when(failed, 1)).alias("failed_count"),
        F.min("tagged.error").alias("error"),
    )
