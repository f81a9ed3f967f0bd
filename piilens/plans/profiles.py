"""Column profiles: which string columns hold which kinds of personal data, and how surely.

A profile scans cells (a sample of each table, or every row), builds each
cell's analysis text, takes the best score per entity type in the cell, and
reports per column and type ``score = sum(cell scores) / non-null cells`` and
``max_score``. All detection is native Spark expressions unless a tagger is
given, so a profile plan is one scan, one projection and one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from piilens.operators import detectors as D
from piilens.operators import ner
from piilens.operators.scoring import (
    entity_aggregates,
    in_review_band,
    sort_summary,
    summary,
)
from piilens.session import collect_bounded, ensure_database, scratch_path
from piilens.sources.cells import KEY, context_text

# Names of the detectors of the full set, in the order reports list them.
DETECTOR_NAMES = (
    "detect_email",
    "detect_phone",
    "detect_credit_card",
    "detect_ip",
    "detect_url",
    "detect_date",
    "detect_crypto",
    "detect_medical_license",
    "deny_list_scan",
    "ner_fixed_score",
)


def deny_list(terms: DataFrame, max_terms: int = 100_000) -> D.DenyListRecognizer:
    """Deny-list recognizer from a ``term, entity_type`` table: trimmed, lower case, distinct."""
    df = terms.select(
        F.col("entity_type"), F.lower(ner.trim_outer(F.col("term"))).alias("term")
    ).where(F.length("term") > 0).distinct()
    rows = collect_bounded(df, max_terms, "deny list")
    return D.DenyListRecognizer(tuple(sorted((r["entity_type"], r["term"]) for r in rows)))


def fixed_score_names(terms: DataFrame, language: str = "en", tagged: bool = False) -> D.Recognizer:
    """Name-list presence for a confidence-free tagger: people and places score 0.85.

    ``tagged`` uses the batched tagger instead of native patterns; results are equal.
    """
    if tagged:
        labels = tuple(sorted(ner.FIXED_SCORE_LABELS.items()))
        return D.TaggedNames(ner.name_list_factory(terms, language), labels, ner.FIXED_SCORE, name="ner_fixed_score")
    levels = D.fixed_score_levels(ner.fixed_listings(terms, language), ner.FIXED_SCORE_LABELS, ner.FIXED_SCORE)
    return D.NameListPresence(levels, name="ner_fixed_score")


def scored_names(terms: DataFrame, language: str = "en", tagged: bool = False) -> D.Recognizer:
    """Name-list presence with listed confidences rounded to two decimals; ``tagged`` as above."""
    if tagged:
        kept = {"PER": "PERSON", "PERSON": "PERSON", "LOC": "LOCATION", "LOCATION": "LOCATION", "ORG": "ORGANIZATION"}
        return D.TaggedNames(ner.name_list_factory(terms, language), tuple(sorted(kept.items())))
    return D.NameListPresence(D.scored_levels(ner.rounded_listings(terms, language)), name="ner_name_list")


def recognizer_set(
    deny_terms: DataFrame | None,
    name_terms: DataFrame | None,
    enabled: Sequence[str] | None = None,
    extra: Sequence[D.Recognizer] = (),
) -> list[D.Recognizer]:
    """The full detector set, narrowed to ``enabled`` names, plus ``extra`` recognizers."""
    wanted = set(DETECTOR_NAMES if enabled is None else enabled)
    unknown = wanted - set(DETECTOR_NAMES)
    if unknown:
        raise ValueError(f"unknown detectors: {sorted(unknown)}")
    out: list[D.Recognizer] = [r for r in D.PATTERN_RECOGNIZERS if r.name in wanted]
    if "deny_list_scan" in wanted and deny_terms is not None:
        out.append(deny_list(deny_terms))
    if "ner_fixed_score" in wanted and name_terms is not None:
        out.append(fixed_score_names(name_terms))
    return out + list(extra)


def analysis_text(cells: DataFrame, text_mode: str = "context") -> Column:
    if text_mode == "context":
        return context_text(F.col("table_name"), F.col("column_name"), F.col("string_value"))
    if text_mode == "value":
        return F.col("string_value")
    raise ValueError("text_mode is 'context' or 'value'")


def score_cells(
    cells: DataFrame,
    recognizers: Sequence[D.Recognizer],
    threshold: str | None = "0.1",
    boost: str | None = None,
    text_mode: str = "context",
    failures: Observation | None = None,
) -> DataFrame:
    """Adds ``results``: the best score per entity type of each cell's analysis text.

    A cell on which a tagger fails has no detections of that tagger; give
    ``failures`` to learn how many there were (:func:`piilens.operators.ner.observe_failures`).
    """
    text = analysis_text(cells, text_mode)
    results = D.cell_results(text, recognizers, threshold, boost, F.col("column_name")).alias("results")
    errors = [e for r in recognizers if (e := r.error(text)) is not None]
    if failures is None:
        return cells.select(*cells.columns, results)
    scored = cells.select(*cells.columns, results, F.coalesce(*errors, F.lit(None).cast("string")).alias("_error"))
    weight = F.col("w") if "w" in cells.columns else None
    return ner.observe_failures(scored, failures, F.col("_error"), weight).drop("_error")


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Each column's distinct non-null values with their counts as weight ``w``.

    Partial aggregation merges repeats inside each task before the shuffle, so
    a value filling a third of a table costs one row per task.
    """
    return (
        cells.where(F.col("string_value").isNotNull())
        .groupBy(*KEY, "string_value")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def profile_aggregates(
    cells: DataFrame,
    recognizers: Sequence[D.Recognizer],
    threshold: str | None = "0.1",
    boost: str | None = None,
    text_mode: str = "context",
    distinct: bool = False,
    failures: Observation | None = None,
) -> DataFrame:
    """Per column and type aggregates; ``distinct`` detects each distinct value once, weighted."""
    if distinct:
        scored = score_cells(distinct_cells(cells), recognizers, threshold, boost, text_mode, failures)
        return entity_aggregates(scored, weight="w")
    return entity_aggregates(score_cells(cells, recognizers, threshold, boost, text_mode, failures))


def profile(cells: DataFrame, recognizers: Sequence[D.Recognizer], **kw) -> DataFrame:
    """Sorted summary ``KEY, entity_type, score, max_score`` of columns with hits."""
    return sort_summary(summary(profile_aggregates(cells, recognizers, **kw)))


def review(
    cells: DataFrame,
    recognizers: Sequence[D.Recognizer],
    hi: str = "0.8",
    lo: str = "0.1",
    max_floor: str = "0.5",
    **kw,
) -> DataFrame:
    """The uncertain findings: ``max_score > max_floor`` and ``lo < score < hi``, all strict."""
    aggs = profile_aggregates(cells, recognizers, **kw)
    return sort_summary(summary(aggs.where(in_review_band(lo, hi, max_floor))))


def save_summary(df: DataFrame, table: str) -> DataFrame:
    """Writes a summary as a catalog table, replacing the previous one, and reads it back sorted."""
    return sort_summary(save_table(df, table))


def save_table(df: DataFrame, table: str) -> DataFrame:
    """Writes a catalog table, replacing the previous one, and reads it back.

    With a persistent catalog the table is a managed table that Spark itself
    replaces. An in-memory catalog forgets its tables when the session ends,
    so there each write goes to a fresh folder under the shared checkpoint
    folder and the table is repointed to it; no earlier folder is touched.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.rsplit(".", 1)[0])
    writer = df.write.mode("overwrite")
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        writer = writer.option("path", scratch_path(spark, "table-" + table.replace(".", "-")))
    writer.saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def tagger_profile_aggregates(
    cells: DataFrame,
    factory,
    text_mode: str = "context",
    entities: Sequence[str] | None = None,
    failures: Observation | None = None,
) -> DataFrame:
    """Profile aggregates with a tagger (a model) as the only detector.

    ``failures`` learns how many cells the tagger failed on.

    Each distinct analysis text is tagged once and weighted by its count, so
    repeated values cost one model call; texts travel to the Python workers in
    Arrow batches.
    """
    text = analysis_text(cells, text_mode)
    distinct = (
        cells.where(F.col("string_value").isNotNull())
        .withColumn("text", text)
        .groupBy(*KEY, "string_value", "text")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    tagged = distinct.withColumn("tagged", ner.tagger_udf(factory)(F.col("text")))
    tagged = ner.observe_failures(tagged, failures, F.col("tagged.error"), F.col("w"))
    spans = tagged.select(*KEY, "string_value", "w", F.explode_outer("tagged.spans").alias("s"))
    spans = spans.select(*KEY, "string_value", "w", "s.label", "s.score")
    normal = ner.normalize_spans(spans.where(F.col("label").isNotNull()), entities)
    best = normal.groupBy(*KEY, "string_value", "w", "entity_type").agg(
        F.max(F.col("score").cast(D.SCORE_TYPE)).alias("score")
    )
    hits = best.groupBy(*KEY, "entity_type").agg(
        F.sum("w").alias("value_count"),
        F.max("score").alias("max_dec"),
        F.sum(F.col("score") * F.col("w")).alias("sum_dec"),
    )
    denominators = distinct.groupBy(*KEY).agg(F.sum("w").alias("sampled_rows_count"))
    return hits.join(denominators, KEY)
