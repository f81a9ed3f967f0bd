"""Tables and summaries that a job did not make survive it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from piilens import jobs
from piilens.operators import detectors as D
from piilens.sources.catalog import mount_folder


def test_mounting_leaves_other_tables_alone(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS keep_me")
    spark.range(3).write.mode("overwrite").saveAsTable("keep_me.member_profiles")
    with pytest.raises(ValueError, match="not mounted"):
        mount_folder(spark, sf0001, ["member_profiles"], "keep_me")
    assert spark.table("keep_me.member_profiles").count() == 3


def test_urls_end_at_any_white_space(spark):
    # Addresses made up for the test.
    text = "see http://a.example.com/x\u00a0next or http://b.example.com/y\u3000next"
    got = spark.createDataFrame([(text,)], "t string").select(F.regexp_extract_all("t", F.lit(D.URL_PATTERN), F.lit(0)).alias("u")).first()["u"]
    assert got == ["http://a.example.com/x", "http://b.example.com/y"]


def test_long_texts_are_analysed(spark, sf0001):
    assert jobs.isolate_errors(spark, sf0001).agg(F.sum("failed_count")).first()[0] == 0


def test_failures_and_own_detectors_cover_every_row(spark, sf0001):
    cells = jobs.unpivot_strings(spark, sf0001).where("string_value is not null").count()
    assert jobs.isolate_errors(spark, sf0001).agg(F.sum("value_count")).first()[0] == cells
    assert jobs.custom_recognizer(spark, sf0001).collect() == jobs.custom_recognizer(spark, sf0001, sample_size=None).collect()
    assert jobs.custom_recognizer(spark, sf0001).collect() != jobs.custom_recognizer(spark, sf0001, sample_size=100).collect()
