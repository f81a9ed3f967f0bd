"""Structured Streaming jobs: a live column profile and an append-only findings table.

Both read a table's parquet files as a stream and keep their progress in a
checkpoint folder, so a restarted query continues where it stopped without
counting a row twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from piilens import jobs
from piilens.operators import detectors as D
from piilens.operators import ner
from piilens.operators.scoring import SUMMARY_COLUMNS, sort_summary, with_scores
from piilens.plans import profiles as P
from piilens.plans.spans import detector_spans
from piilens.session import scratch_path
from piilens.sources.catalog import TableRef
from piilens.sources.cells import KEY, melt_strings


def read_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Parquet files arriving in the folder ``path`` (only names matching ``file_glob``), as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_path(folder: str, table: str) -> str:
    """The table ``<folder>/<table>.parquet`` as a stream's source, whether it is one file or a folder of files.

    A stream reads a plain path as a folder only; a pattern may name either.
    """
    return f"{folder.rstrip('/')}/{{{table}}}.parquet"


def running_aggregates(
    rows: DataFrame,
    ref: TableRef,
    recognizers: Sequence[D.Recognizer],
    key_cols: Sequence[str] | None,
    threshold: str | None = "0.1",
) -> DataFrame:
    """Streaming per-column, per-type counts and score sums of all rows so far.

    Redelivered rows are dropped by ``key_cols`` (kept in state without a
    watermark, so a row counts however late it arrives). Non-null cells also
    emit a counting entry with a null type, giving the denominators from the
    same stateful aggregation.
    """
    if key_cols:
        rows = rows.dropDuplicates(list(key_cols))
    cells = melt_strings(rows, ref)
    scored = P.score_cells(cells, recognizers, threshold)
    counter = F.array(F.struct(F.lit(None).cast("string").alias("entity_type"), F.lit(None).cast(D.SCORE_TYPE).alias("score")))
    exploded = scored.where(F.col("string_value").isNotNull()).select(
        *KEY, F.inline_outer(F.concat(F.col("results"), counter))
    )
    return exploded.groupBy(*KEY, "entity_type").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.max("score").alias("max_dec"),
        F.sum("score").alias("sum_dec"),
    )


def publish_summary(aggs: DataFrame, table: str) -> DataFrame:
    """Summary rows from complete running aggregates, written over the published table."""
    w = Window.partitionBy(*KEY)
    with_n = aggs.withColumn("sampled_rows_count", F.max(F.when(F.col("entity_type").isNull(), F.col("value_count"))).over(w))
    rows = with_scores(with_n.where(F.col("entity_type").isNotNull())).select(*SUMMARY_COLUMNS)
    return P.save_summary(rows, table)


def profile_stream(
    spark: SparkSession,
    source: str,
    schema,
    ref: TableRef,
    recognizers: Sequence[D.Recognizer],
    table: str,
    checkpoint: str,
    key_cols: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the live profile until every available file is read; return the published summary.

    The stateful operators get ``state_partitions`` partitions (default: the
    cluster's parallelism), fixed in the checkpoint at the first start.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    rows = read_stream(session, source, schema, max_files_per_trigger, file_glob)
    aggs = running_aggregates(rows, ref, recognizers, key_cols)
    query = (
        aggs.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: publish_summary(batch, table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The table was rewritten from the stream's own session; drop any cached listing here.
    spark.catalog.refreshTable(table)
    return sort_summary(spark.table(table))


def pii_profile_stream(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Live full-scan profile of the storefront request log, redeliveries dropped by request_id."""
    jobs.mount_crm(spark, folder)
    schema = jobs.crm_table(spark, "web_requests").schema
    ref = TableRef(jobs.CATALOG, jobs.CRM_SCHEMA, "web_requests", "spark_catalog")
    return profile_stream(
        spark,
        table_path(folder, "web_requests"),
        schema,
        ref,
        jobs.full_recognizers(spark),
        jobs.report_table("web_requests_live_profile"),
        checkpoint or scratch_path(spark, "stream-profile"),
        key_cols=["request_id"],
    )


def findings_stream(
    spark: SparkSession,
    source: str,
    schema,
    id_cols: Sequence[str],
    text_col: str,
    recognizers: Sequence[D.Recognizer],
    name_factory,
    findings: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Append each arriving row's spans to a parquet findings folder, exactly once.

    The file sink commits every batch in its own log, so a restarted query
    neither repeats nor skips a batch, and readers see committed files only.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger, file_glob)
    spans = detector_spans(rows, id_cols, text_col, recognizers, name_factory)
    query = (
        spans.writeStream.format("parquet")
        .option("path", findings)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(findings)


def ticket_detections_stream(spark: SparkSession, folder: str, findings: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Spans of every arriving service ticket appended to a findings table."""
    jobs.mount_crm(spark, folder)
    schema = jobs.crm_table(spark, "service_tickets").schema
    recs = jobs.full_recognizers(spark, enabled=[n for n in P.DETECTOR_NAMES if n != "ner_fixed_score"])
    factory = ner.name_list_factory(jobs.config_table(spark, "ner_terms"))
    base = scratch_path(spark, "ticket-findings")
    return findings_stream(
        spark,
        table_path(folder, "service_tickets"),
        schema,
        ["ticket_id"],
        "body",
        recs,
        factory,
        findings or f"{base}/findings",
        checkpoint or f"{base}/checkpoint",
    )
