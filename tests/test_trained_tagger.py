"""The trained tagger, span evidence in any column, tagger comparison and batch detectors."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from piilens import jobs
from piilens.operators.detectors import EMAIL, PHONE, TaggedNames
from piilens.operators.token_model import FEATURES, end_to_end, feature_keys, feature_name, named_keys, tags_of, tokens
from piilens.plans import training
from piilens.plans.comparison import compare_taggers
from piilens.sources.catalog import resolve_tables

CELLS = "table_catalog string, table_schema string, table_name string, column_name string, string_value string"


def _cells(spark, values):
    return spark.createDataFrame([("c", "s", "t", "note", v) for v in values], CELLS)


def test_tokens_split_scripts_and_tags_follow_names():
    # Made-up complaint for the test.
    found = tokens("客戶Rino Hopel投訴")
    assert [w for w, _, _ in found] == ["客", "戶", "Rino", "Hopel", "投", "訴"]
    names = [("PER", 2, 12), ("LOC", 2, 6), ("ORG", 3, 12)]
    assert tags_of(found, names) == ["O", "O", "B-PER", "I-PER", "O", "O"]


def test_model_without_any_name_finds_none(spark):
    rows = spark.createDataFrame([(1, "No name here.")], "id long, text string")
    model = training.train_tagger(rows, spark.createDataFrame([], "id long, label string, start int, end int"), "id", "text")
    assert model()(["Ann Bolt", ""]) == [[], []]


def test_training_reads_texts_a_few_times(spark):
    # Made-up sentences for the test.
    rows = spark.createDataFrame([(i, f"Customer Ann Bolt called about parcel {i % 7}.") for i in range(60)], "id long, text string")
    names = spark.createDataFrame([(i, "PER", 9, 17) for i in range(60)], "id long, label string, start int, end int")
    spark.sparkContext.setJobGroup("training", "training")
    try:
        training.train_tagger(rows, names, "id", "text")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("training")) < 30


def test_written_out_features_have_the_keys_of_their_tokens():
    words, at = end_to_end([["Dr", ".", "Ann", ":", "42"], [], ["客", "x"]])
    assert [words[i] for i in at] == ["Dr", ".", "Ann", ":", "42", "客", "x"]
    keys = feature_keys(words, at)
    for i in range(len(FEATURES)):
        assert (named_keys([feature_name(i, words, place) for place in at]) == keys[i]).all()


def test_held_out_tickets_are_tagged_well(spark, sf001):
    spans = jobs.ner_train_tagger(spark, sf001)
    found = {(r["ticket_id"], r["start"], r["end"], r["entity_type"]) for r in spans.collect()}
    known = {
        (r["ticket_id"], r["start"], r["end"], r["entity_type"])
        for r in jobs._known_names(spark).where("ticket_id % 5 = 0").collect()
    }
    assert len(found & known) >= 0.6 * len(known) and len(found & known) >= 0.6 * len(found)
    assert spark.table(jobs.report_table("ticket_tagger_quality")).count() == 3


def test_same_tickets_are_learned_once(spark, sf0001, monkeypatch):
    tickets = jobs._tickets(spark, sf0001)
    first = jobs._trained_tagger(tickets)
    monkeypatch.setattr(training, "train_tagger", None)
    again = jobs._trained_tagger(tickets.repartition(3))
    assert again.tags == first.tags and (again.weights == first.weights).all() and (again.moves == first.moves).all()


def test_compared_taggers_count_each_span_once(spark):
    schema = "id long, label string, start int, end int, score double"
    stored = spark.createDataFrame(
        [(1, "PER", 0, 3, 0.9), (1, "PERSON", 0, 3, 0.8), (1, "LOC", 5, 9, 0.9), (2, "MISC", 0, 2, 0.9)], schema
    ).withColumn("model", F.lit("m"))
    listed = spark.createDataFrame([(1, "PER", 0, 3, 1.0), (2, "PER", 4, 6, 1.0), (3, "PER", 0, 3, 1.0)], schema)
    got = {tuple(r) for r in compare_taggers(stored, listed, "id").collect()}
    assert got == {("m", "PERSON", 1, 0, 1, 1.0, 0.5), ("m", "LOCATION", 0, 1, 0, 0.0, None)}


def test_compared_texts_are_not_broadcast(spark, sf0001, capsys):
    report = jobs.tagger_comparison(spark, sf0001)
    report.explain()
    report.collect()
    report.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_full_rule_scan_never_exceeds_search(spark, odd):
    key = lambda rows: Counter({(r["table_name"], r["column_name"], r["rule_name"]): r["match_count"] for r in rows.collect()})
    full, search = key(jobs.rule_scan_full(spark, odd)), key(jobs.rule_scan(spark, odd))
    assert full and full <= search


@dataclass(frozen=True)
class Shouting:
    """A user's own detector on batches of texts: the first word if it is in upper case."""

    key: str = "shouting"

    def __call__(self):
        return lambda texts: [[("LOUD", 0, len(t.split()[0]), 0.777)] if t.split()[0].isupper() else [] for t in texts]


def test_configured_catalog_is_looked_at_before_its_first_use(spark):
    spark.conf.set("spark.sql.catalog.not_there", "no.such.Catalog")
    try:
        with pytest.raises(Exception, match="not_there|no.such.Catalog"):
            resolve_tables(spark, "not_there.*.*")
    finally:
        spark.conf.unset("spark.sql.catalog.not_there")
