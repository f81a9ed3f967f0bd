"""Resumable batches, summary merges, sampled estimates and streams against uninterrupted runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from piilens import jobs
from piilens.plans import profiles as P
from piilens.sources.catalog import TableRef
from piilens.streaming import pii_profile_stream, profile_stream, ticket_detections_stream

from helpers import rows_of


def _write_parts(df, folder, parts):
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_profile_stream_is_batch_independent_and_drops_redeliveries(spark, sf0001, scratch):
    jobs.mount_crm(spark, sf0001)
    requests = jobs.crm_table(spark, "web_requests")
    src = os.path.join(scratch, "in")
    _write_parts(requests.unionByName(requests.limit(20)), src, 4)
    ref = TableRef("local", "crm_silver", "web_requests", "spark_catalog")
    recs = jobs.full_recognizers(spark)
    got = profile_stream(spark, src + "/*", requests.schema, ref, recs, "piilens_test.live", os.path.join(scratch, "ck"),
                         key_cols=["request_id"], max_files_per_trigger=1, file_glob="*.parquet")
    full = P.profile(jobs.unpivot_strings(spark, sf0001).where(F.col("table_name") == "web_requests"), recs)
    deduped_cells = jobs.C.melt_strings(requests.dropDuplicates(["request_id"]), ref)
    assert rows_of(got) == rows_of(P.profile(deduped_cells, recs))
    assert full.count() > 0


def test_detect_spans_law(spark, sf0001):
    spans = jobs.detect_spans(spark, sf0001).join(jobs.crm_table(spark, "service_tickets"), "ticket_id")
    bad = spans.where(F.expr("substring(body, start + 1, `end` - start)") != F.col("text"))
    assert spans.count() > 0 and bad.count() == 0
    assert spans.groupBy("ticket_id", "entity_type", "start", "end").count().where("count > 1").count() == 0


def test_profile_stream_restart_counts_each_row_once(spark, sf0001, scratch):
    jobs.mount_crm(spark, sf0001)
    requests = jobs.crm_table(spark, "web_requests")
    parts = requests.randomSplit([1.0, 1.0, 1.0], seed=11)
    src, ck = os.path.join(scratch, "in"), os.path.join(scratch, "ck")
    ref = TableRef("local", "crm_silver", "web_requests", "spark_catalog")
    recs = jobs.full_recognizers(spark)
    parts[0].coalesce(1).write.parquet(os.path.join(src, "a"))
    parts[1].limit(5).coalesce(1).write.parquet(os.path.join(src, "b"))
    profile_stream(spark, src + "/*", requests.schema, ref, recs, "piilens_test.live2", ck, key_cols=["request_id"])
    parts[1].coalesce(1).write.parquet(os.path.join(src, "c"))
    parts[2].coalesce(1).write.parquet(os.path.join(src, "d"))
    got = profile_stream(spark, src + "/*", requests.schema, ref, recs, "piilens_test.live2", ck, key_cols=["request_id"])
    want = P.profile(jobs.C.melt_strings(requests.dropDuplicates(["request_id"]), ref), recs)
    assert rows_of(got) == rows_of(want)


def _tables_as_folders(spark, sf0001, scratch, table):
    """The small tables again, ``table`` and its configuration as folders of several files."""
    for name in [table, "deny_terms", "ner_terms"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for name in {*jobs.CRM_TABLES, *jobs.CONFIG_TABLES} - {table, "deny_terms", "ner_terms"}:
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_request_stream_reads_a_table_of_several_files(spark, sf0001, scratch):
    expected = rows_of(pii_profile_stream(spark, sf0001))
    assert expected and rows_of(pii_profile_stream(spark, _tables_as_folders(spark, sf0001, scratch, "web_requests"))) == expected


def test_ticket_stream_reads_a_table_of_several_files(spark, sf0001, scratch):
    expected = rows_of(ticket_detections_stream(spark, sf0001))
    assert expected and rows_of(ticket_detections_stream(spark, _tables_as_folders(spark, sf0001, scratch, "service_tickets"))) == expected
