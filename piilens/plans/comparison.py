"""Compare what two named-entity taggers find in the same texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piilens.operators.ner import normalize_spans


def compare_taggers(stored: DataFrame, listed: DataFrame, id_col: str) -> DataFrame:
    """Per model and entity type: spans of both sides, of the model alone and of the list alone.

    ``stored`` holds raw spans of one or more models (column ``model``);
    ``listed`` those of the tagger they are compared with. Each model is compared
    on the texts that it has any span for. Repeated spans count once. Texts are
    matched by a shuffle, however short their ids are, so none pass through the driver.
    """
    span = [id_col, "entity_type", "start", "end"]
    texts = stored.select("model", id_col).distinct()
    theirs = normalize_spans(stored).select("model", *span).distinct()
    ours = normalize_spans(listed).select(*span).distinct().join(texts.hint("merge"), id_col).select("model", *span)
    sides = theirs.withColumn("side", F.lit(1)).unionByName(ours.withColumn("side", F.lit(2)))
    found = sides.groupBy("model", *span).agg(F.sum("side").alias("sides"))
    both, model_only, list_only = (F.count(F.when(F.col("sides") == n, 1)) for n in (3, 1, 2))
    return found.groupBy("model", "entity_type").agg(
        both.alias("both_count"), model_only.alias("model_only_count"), list_only.alias("list_only_count"),
        F.try_divide(both, both + model_only).alias("precision"), F.try_divide(both, both + list_only).alias("recall"),
    )
