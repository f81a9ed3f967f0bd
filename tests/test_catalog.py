"""Resolving table patterns against Spark's catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from piilens import jobs
from piilens.sources.catalog import resolve_tables, string_column_inventory


def test_patterns_ignore_case_and_skip_views(spark, sf0001):
    jobs.mount_crm(spark, sf0001)
    spark.range(3).withColumn("s", F.lit("x")).createOrReplaceTempView("member_profiles_view")
    upper = [r.table for r in resolve_tables(spark, "LOCAL.CRM_SILVER.*")]
    assert upper == sorted(jobs.CRM_TABLES)
    assert [r.table for r in resolve_tables(spark, "local.crm_silver.txn_lines")] == ["txn_lines"]
    assert resolve_tables(spark, "local.nowhere.*") == []


def test_plain_session_tables_resolve_under_their_catalog(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS piilens_plain LOCATION '{scratch}/db'")
    notes = spark.range(2).withColumn("note", F.lit("call 91234567"))
    notes.write.mode("overwrite").option("path", f"{scratch}/notes").saveAsTable("piilens_plain.notes")
    refs = resolve_tables(spark, "spark_catalog.piilens_plain.*")
    assert [(r.catalog, r.schema, r.table) for r in refs] == [("spark_catalog", "piilens_plain", "notes")]
    inv = string_column_inventory(spark, "spark_catalog.piilens_plain.*").collect()
    assert [(r["column_name"], r["column_position"]) for r in inv] == [("note", 1)]


def test_inventory_counts(spark, sf0001):
    jobs.mount_crm(spark, sf0001)
    counts = {r["table_name"]: r["n"] for r in string_column_inventory(spark, jobs.CRM_PATTERN).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"member_profiles": 14, "txn_lines": 7, "datamart_snapshot": 6, "service_tickets": 5, "web_requests": 5}
