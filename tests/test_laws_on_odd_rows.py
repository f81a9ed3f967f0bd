"""Laws every report keeps, checked on a copy of the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from piilens import jobs
from piilens.sources.cells import KEY


def test_profile_scores_are_bounded(spark, odd):
    for job in (jobs.pii_profile, jobs.ner_profile, jobs.pii_profile_value_only, jobs.pii_profile_context_boost):
        df = job(spark, odd)
        assert df.count() > 0
        assert df.where(~((F.col("score") > 0) & (F.col("score") <= F.col("max_score") + 1e-12) & (F.col("max_score") <= 1))).count() == 0


def test_review_is_inside_profile(spark, odd):
    profile = {tuple(r) for r in jobs.pii_profile(spark, odd).collect()}
    review = {tuple(r) for r in jobs.pii_review(spark, odd).collect()}
    assert review <= profile
    assert all(r[5] < 0.8 for r in review)


def test_full_scan_review_is_inside_full_scan_profile(spark, odd):
    profile = {tuple(r) for r in jobs.pii_profile_full_scan(spark, odd).collect()}
    review = {tuple(r) for r in jobs.pii_review_full_scan(spark, odd).collect()}
    assert review and review <= profile


def test_boost_never_lowers(spark, odd):
    base = {tuple(r[:5]): r[5] for r in jobs.pii_profile(spark, odd).collect()}
    boosted = {tuple(r[:5]): r[5] for r in jobs.pii_profile_context_boost(spark, odd).collect()}
    assert set(base) <= set(boosted)
    assert all(boosted[k] >= v - 1e-12 for k, v in base.items())


def test_aggregates_laws(spark, odd):
    df = jobs.entity_aggregates_report(spark, odd)
    assert df.where(F.col("value_count") > F.col("sampled_rows_count")).count() == 0
    dropped = {tuple(r) for r in df.select(*KEY, "entity_type", "score", "max_score").collect()}
    assert dropped == {tuple(r) for r in jobs.pii_profile(spark, odd).collect()}


def test_full_scan_equals_large_sample(spark, odd):
    from piilens.plans import profiles as P
    from piilens.sources import cells as C

    jobs.mount_crm(spark, odd)
    recs = jobs.full_recognizers(spark)
    sampled = P.profile(C.sample_cells(spark, jobs.CRM_PATTERN, 10_000_000), recs)
    assert {tuple(r) for r in sampled.collect()} == {tuple(r) for r in jobs.pii_profile_full_scan(spark, odd).collect()}


def test_cell_detections_one_row_per_type(spark, odd):
    df = jobs.cell_detections(spark, odd)
    per_cell = jobs.cell_entity_scores(spark, odd)
    assert df.count() == per_cell.select(F.sum(F.size("results"))).first()[0]


def test_distinct_estimate_within_ten_percent(spark, odd):
    est = {tuple(r[:4]): r[4] for r in jobs.column_distinct_estimate(spark, odd).collect()}
    exact = {tuple(r[:4]): r[6] for r in jobs.column_value_stats(spark, odd).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
