"""Label handling, the name-list tagger, and agreement of its native and batched forms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from piilens import jobs
from piilens.operators import ner
from piilens.plans import profiles as P


@dataclass(frozen=True)
class StubFactory:
    """A tagger that returns fixed raw spans for one sentence, standing in for a model."""

    spans: tuple

    @property
    def key(self) -> str:
        return f"stub:{self.spans!r}"

    def __call__(self):
        return lambda texts: [list(self.spans) for _ in texts]


# Made-up sentence and model output for the test.
SENTENCE = "Mira Holt joined Acme Labs in Oslo for Expo."
STUB = (("PER", 0, 9, 0.998), ("ORG", 17, 26, 0.874), ("ORGANIZATION", 17, 26, 0.900), ("LOCATION", 30, 34, 0.912), ("MISC", 39, 43, 0.990))


def test_select_entities_repeats_and_skips(spark):
    df = spark.createDataFrame([("PER", 0.5), ("LOC", 0.5)], "label string, score double")
    assert ner.normalize_spans(df, ["PERSON", "PERSON", "MISCELLANEOUS"]).count() == 2
    assert ner.normalize_spans(df, []).count() == 2


def test_explanation_names_the_raw_label(spark):
    df = spark.createDataFrame([("PER", 0.876)], "label string, score double")
    r = ner.explain(ner.normalize_spans(df)).first()["explanation"]
    assert (r["recognizer"], r["original_score"], r["textual_explanation"]) == ("ModelRecognizer", 0.88, "Identified as PER by Named Entity Recognition")


def test_name_list_boundaries_and_overlaps():
    tagger = ner.NameListTagger((("Port Neor", "LOC", 0.9), ("Neor", "LOC", 0.5), ("Rino Hopel", "PER", 0.8), ("Rino Hopel", "PERSON", 0.7)))
    # Made-up sentence: a name glued to Chinese characters is not found.
    assert tagger.tag("客戶Rino Hopel投訴") == []
    got = tagger.tag("At Port Neor, Rino Hopel.")
    assert got == [("LOC", 3, 12, 0.9), ("LOC", 8, 12, 0.5), ("PER", 14, 24, 0.8), ("PERSON", 14, 24, 0.7)]


def test_failing_tagger_is_isolated_per_text(spark):
    @dataclass(frozen=True)
    class Picky:
        key: str = "picky"

        def __call__(self):
            def tag(texts):
                if any("bad" in t for t in texts):
                    raise ValueError("cannot read this text")
                return [[("PER", 0, 1, 0.9)] for _ in texts]

            return tag

    df = spark.createDataFrame([(1, "good"), (2, "bad"), (3, None)], "id long, text string")
    out = {r["id"]: r for r in df.withColumn("t", ner.tagger_udf(Picky())(F.col("text"))).collect()}
    assert len(out[1]["t"]["spans"]) == 1 and out[1]["t"]["error"] is None
    assert out[2]["t"]["spans"] == [] and "cannot read" in out[2]["t"]["error"]
    assert out[3]["t"]["spans"] == [] and out[3]["t"]["error"] is None


def test_native_name_presence_matches_batched_tagger(spark, sf0001):
    """The native name-list profile and the tagger-driven profile give the same rows."""
    jobs.mount_crm(spark, sf0001)
    terms = jobs.config_table(spark, "ner_terms")
    cells = jobs.sample_cells(spark, sf0001)
    native = {tuple(r) for r in P.profile(cells, [P.scored_names(terms)], threshold=None).collect()}
    batched = {tuple(r) for r in jobs.ner_model_profile(spark, sf0001, ner.name_list_factory(terms)).collect()}
    assert native == batched and native


def test_gazetteer_spans_select_terms(spark, sf0001):
    spans = jobs.ner_gazetteer_spans(spark, sf0001)
    tickets = jobs.crm_table(spark, "service_tickets")
    joined = spans.join(tickets, "ticket_id").select(F.expr("substring(body, start + 1, `end` - start)").alias("t"))
    terms = {r["term"].strip() for r in jobs.config_table(spark, "ner_terms").collect()}
    assert spans.count() > 0
    assert {r["t"] for r in joined.collect()} <= terms


def test_tagger_and_native_patterns_give_the_same_profile(spark, sf0001):
    jobs.mount_crm(spark, sf0001)
    terms = jobs.config_table(spark, "ner_terms")
    cells = jobs.sample_cells(spark, sf0001)
    key = lambda recs, t: sorted(tuple(r) for r in P.profile(cells, recs, threshold=t).collect())
    assert key([P.scored_names(terms, tagged=True)], None) == key([P.scored_names(terms)], None)
    assert key([P.fixed_score_names(terms, tagged=True)], "0.1") == key([P.fixed_score_names(terms)], "0.1")


def test_own_label_groups_bring_their_entities(spark):
    spans = spark.createDataFrame([("MISC",), ("PER",)], "label string")
    kept = ner.label_groups(spans, groups=[({"MISCELLANEOUS"}, {"MISC"})]).collect()
    assert [tuple(r) for r in kept] == [("MISC", "MISCELLANEOUS")]


def test_a_tagger_that_returns_too_few_results_loses_no_text(spark):
    def short(texts):
        return [[("PER", 0, 1, 0.5)]]

    spans, errors = ner._tag_batch(short, ["a", "b"], None)
    assert [len(s) for s in spans] == [1, 1] and errors == [None, None]
