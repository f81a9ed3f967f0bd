"""Ready-to-run jobs over a folder of parquet tables.

Each job takes ``(spark, folder)``: it mounts the folder's tables in Spark's
catalog and returns the job's result as a DataFrame. The retail CRM tables
are mounted as ``local.crm_silver``, the scan's configuration tables as
``local.scan_config`` and the shared sample tables as ``local.testdata``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from piilens.operators import detectors as D
from piilens.operators import ner
from piilens.operators.scoring import aggregate_report, detections, entity_aggregates, sort_summary, summary
from piilens.plans import profiles as P
from piilens.sources import cells as C
from piilens.session import materialize, scratch_path, spread
from piilens.sources.catalog import mount_folder, read_table, resolve_tables, string_column_inventory as inventory

CATALOG = "local"
CRM_SCHEMA = "crm_silver"
CONFIG_SCHEMA = "scan_config"
SHARED_SCHEMA = "testdata"
CRM_PATTERN = f"{CATALOG}.{CRM_SCHEMA}.*"
SHARED_PATTERN = f"{CATALOG}.{SHARED_SCHEMA}.*"
REPORTS_DB = "piilens_reports"

# Raw silver tables of the retail loyalty CRM.
CRM_TABLES = ["member_profiles", "txn_lines", "datamart_snapshot", "service_tickets", "web_requests"]
# The scan's own configuration and an external model's raw output.
CONFIG_TABLES = ["tagger_output", "detection_rules", "deny_terms", "ner_terms"]
# Shared sample tables.
SHARED_TABLES = [
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem",
    "events", "documents", "embeddings", "pages", "benchmark", "labels", "conversations",
]


def mount_crm(spark: SparkSession, folder: str) -> None:
    """Mount the folder's CRM tables as ``local.crm_silver`` and its configuration as ``local.scan_config``."""
    mount_folder(spark, folder, CRM_TABLES, CRM_SCHEMA, CATALOG)
    mount_folder(spark, folder, CONFIG_TABLES, CONFIG_SCHEMA, CATALOG)


def mount_shared(spark: SparkSession, folder: str) -> None:
    """Mount the folder's shared sample tables as ``local.testdata``."""
    mount_folder(spark, folder, SHARED_TABLES, SHARED_SCHEMA, CATALOG)


def config_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(f"`{CONFIG_SCHEMA}`.`{name}`")


def crm_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(f"`{CRM_SCHEMA}`.`{name}`")


def full_recognizers(spark: SparkSession, enabled=None, extra=()) -> list[D.Recognizer]:
    return P.recognizer_set(config_table(spark, "deny_terms"), config_table(spark, "ner_terms"), enabled, extra)


def report_table(name: str) -> str:
    return f"{REPORTS_DB}.{name}"


# ---------------------------------------------------------------------------
# Entry job on the shared tables.


def contact_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which shared-table columns hold emails, IP addresses, URLs or phone numbers (sample of 100)."""
    mount_shared(spark, folder)
    cells = C.sample_cells(spark, SHARED_PATTERN, C.SAMPLE_SIZE)
    return P.profile(cells, D.CONTACT_PATTERNS, threshold=None)


# ---------------------------------------------------------------------------
# Tables, cells and column statistics.


def string_column_inventory(spark: SparkSession, folder: str, pattern: str = CRM_PATTERN) -> DataFrame:
    """Top-level string columns of every table of ``pattern`` and their places."""
    mount_crm(spark, folder)
    return inventory(spark, pattern)


def sample_cells(
    spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, sample_size: int | None = C.SAMPLE_SIZE
) -> DataFrame:
    """Cells of ``sample_size`` rows of each table of ``pattern``, or of every row for ``None``."""
    mount_crm(spark, folder)
    return C.unpivot_strings(spark, pattern) if sample_size is None else C.sample_cells(spark, pattern, sample_size)


def unpivot_strings(spark: SparkSession, folder: str, pattern: str = CRM_PATTERN) -> DataFrame:
    """Every cell of every table of ``pattern``."""
    return sample_cells(spark, folder, pattern, sample_size=None)


def sampled_rows_count(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null sampled cells per CRM column."""
    return C.sampled_rows_count(sample_cells(spark, folder))


def context_text(spark: SparkSession, folder: str) -> DataFrame:
    """Analysis text of every sampled CRM cell."""
    return C.with_context_text(sample_cells(spark, folder))


def column_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, values and distinct values per CRM column over all rows."""
    return C.column_value_stats(unpivot_strings(spark, folder))


def column_distinct_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per CRM column over all rows."""
    return C.column_distinct_estimate(unpivot_strings(spark, folder))


def distinct_values(spark: SparkSession, folder: str, table: str = "txn_lines", column: str = "brand_desc") -> DataFrame:
    """Distinct values of one CRM column."""
    mount_crm(spark, folder)
    return C.distinct_values(spark, f"`{CRM_SCHEMA}`.`{table}`", column)


def preview_rows(spark: SparkSession, folder: str, table: str = "datamart_snapshot", n: int = 20) -> DataFrame:
    """A few whole rows of one CRM table."""
    mount_crm(spark, folder)
    return C.preview_rows(spark, f"`{CRM_SCHEMA}`.`{table}`", n)


# ---------------------------------------------------------------------------
# Profiles.


def pii_profile(
    spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, sample_size: int | None = C.SAMPLE_SIZE
) -> DataFrame:
    """Profile of the CRM tables' sampled cells with the full detector set, kept as a table."""
    cells = sample_cells(spark, folder, pattern, sample_size)
    return P.save_summary(P.profile(cells, full_recognizers(spark)), report_table("pii_profile"))


def pii_review(
    spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, sample_size: int | None = C.SAMPLE_SIZE
) -> DataFrame:
    """The uncertain findings of the CRM profile (0.1 < score < 0.8, max_score > 0.5)."""
    cells = sample_cells(spark, folder, pattern, sample_size)
    return P.review(cells, full_recognizers(spark), hi="0.8")


def ner_profile(
    spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, sample_size: int | None = C.SAMPLE_SIZE
) -> DataFrame:
    """Profile of the CRM tables' sampled cells with the name list as the only detector."""
    cells = sample_cells(spark, folder, pattern, sample_size)
    return P.profile(cells, [P.scored_names(config_table(spark, "ner_terms"))], threshold=None)


def ner_review(
    spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, sample_size: int | None = C.SAMPLE_SIZE
) -> DataFrame:
    """The uncertain name-list findings (0.1 < score < 0.85, max_score > 0.5), kept as a table."""
    cells = sample_cells(spark, folder, pattern, sample_size)
    rec = [P.scored_names(config_table(spark, "ner_terms"))]
    return P.save_summary(P.review(cells, rec, hi="0.85", threshold=None), report_table("ner_review"))


def pii_profile_full_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Profile over every row of the CRM tables, kept as a table."""
    mount_crm(spark, folder)
    cells = C.unpivot_strings(spark, CRM_PATTERN)
    report = P.profile(cells, full_recognizers(spark), distinct=True)
    return P.save_summary(report, report_table("pii_profile_full_scan"))


def pii_review_full_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The uncertain findings of the full-scan CRM profile (0.1 < score < 0.8, max_score > 0.5)."""
    mount_crm(spark, folder)
    cells = C.unpivot_strings(spark, CRM_PATTERN)
    return P.review(cells, full_recognizers(spark), hi="0.8", distinct=True)


def ner_profile_full_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Name-list profile over every row of the CRM tables."""
    mount_crm(spark, folder)
    cells = C.unpivot_strings(spark, CRM_PATTERN)
    return P.profile(cells, [P.scored_names(config_table(spark, "ner_terms"))], threshold=None, distinct=True)


def pii_profile_value_only(spark: SparkSession, folder: str) -> DataFrame:
    """Profile on the values alone, without table and column names in the text."""
    mount_crm(spark, folder)
    cells = C.sample_cells(spark, CRM_PATTERN, C.SAMPLE_SIZE)
    return P.profile(cells, full_recognizers(spark), text_mode="value")


def pii_profile_custom_set(spark: SparkSession, folder: str, enabled=None) -> DataFrame:
    """Profile with a chosen set of detectors switched on (all by default; an empty set gives no rows)."""
    mount_crm(spark, folder)
    cells = C.sample_cells(spark, CRM_PATTERN, C.SAMPLE_SIZE)
    return P.profile(cells, full_recognizers(spark, enabled=None if enabled is None else list(enabled)))


def pii_profile_context_boost(spark: SparkSession, folder: str, boost: str | None = "0.35") -> DataFrame:
    """Profile where a finding scores higher when the column's name supports it."""
    mount_crm(spark, folder)
    cells = C.sample_cells(spark, CRM_PATTERN, C.SAMPLE_SIZE)
    return P.profile(cells, full_recognizers(spark), boost=boost)


def pii_profile_incremental(spark: SparkSession, folder: str, state: str | None = None, pattern: str = CRM_PATTERN) -> DataFrame:
    """The full-scan profile, kept current: of files that an earlier run with the same ``state`` folder has seen, nothing is read."""
    from piilens.plans.incremental import incremental_profile

    mount_crm(spark, folder)
    return incremental_profile(spark, pattern, full_recognizers(spark), state or scratch_path(spark, "profile-files"))


def pii_profile_near_words(spark: SparkSession, folder: str, boost: str = "0.35", window: int = 5) -> DataFrame:
    """Profile of every row where a finding scores higher when words just before it support it."""
    from piilens.plans.near_words import near_words_profile

    return near_words_profile(unpivot_strings(spark, folder), full_recognizers(spark), boost, window)


def cell_entity_scores(spark: SparkSession, folder: str, threshold: str | None = "0.1") -> DataFrame:
    """Best score per entity type of every sampled CRM cell."""
    mount_crm(spark, folder)
    cells = C.sample_cells(spark, CRM_PATTERN, C.SAMPLE_SIZE)
    scored = P.score_cells(cells, full_recognizers(spark), threshold=threshold)
    results = F.transform(
        F.col("results"),
        lambda r: F.struct(r["entity_type"].alias("entity_type"), r["score"].cast("double").alias("score")),
    )
    return scored.select(*C.CELL_COLUMNS, results.alias("results"))


def cell_detections(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sampled CRM cell and entity type found."""
    mount_crm(spark, folder)
    cells = C.sample_cells(spark, CRM_PATTERN, C.SAMPLE_SIZE)
    found = detections(P.score_cells(cells, full_recognizers(spark)))
    return found.withColumn("score", F.col("score").cast("double"))


def entity_aggregates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hit counts, best score, score sum, denominator and score per CRM column and type."""
    mount_crm(spark, folder)
    cells = C.sample_cells(spark, CRM_PATTERN, C.SAMPLE_SIZE)
    return aggregate_report(entity_aggregates(P.score_cells(cells, full_recognizers(spark))))


# ---------------------------------------------------------------------------
# One detector over every cell of the CRM tables.


def _match_job(spark: SparkSession, folder: str, recognizer: D.PatternRecognizer) -> DataFrame:
    from piilens.plans.matches import match_report

    return match_report(unpivot_strings(spark, folder), recognizer)


def detect_email(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses in every CRM string column, per distinct match."""
    return _match_job(spark, folder, D.EMAIL)


def detect_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Telephone numbers in every CRM string column, per distinct match."""
    return _match_job(spark, folder, D.PHONE)


def detect_credit_card(spark: SparkSession, folder: str) -> DataFrame:
    """Card numbers passing the Luhn check in every CRM string column."""
    return _match_job(spark, folder, D.CREDIT_CARD)


def detect_ip(spark: SparkSession, folder: str) -> DataFrame:
    """IPv4 and IPv6 addresses in every CRM string column."""
    return _match_job(spark, folder, D.IP_ADDRESS)


def detect_url(spark: SparkSession, folder: str) -> DataFrame:
    """Web addresses in every CRM string column."""
    return _match_job(spark, folder, D.URL)


def detect_date(spark: SparkSession, folder: str) -> DataFrame:
    """Existing calendar dates written as text in every CRM string column."""
    return _match_job(spark, folder, D.DATE_TIME)


def detect_crypto(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet addresses with a valid Base58Check checksum in every CRM string column."""
    return _match_job(spark, folder, D.CRYPTO)


def detect_medical_license(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriber licence numbers with a valid check digit in every CRM string column."""
    return _match_job(spark, folder, D.MEDICAL_LICENSE)


def deny_list_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Deny terms found in every CRM string column, per entity type and term."""
    from piilens.plans.matches import deny_list_report

    cells = unpivot_strings(spark, folder)
    return deny_list_report(cells, P.deny_list(config_table(spark, "deny_terms")))


def member_data_map(spark: SparkSession, folder: str) -> DataFrame:
    """For every loyalty member, which CRM columns hold which kinds of their personal data."""
    from piilens.plans.members import personal_data_map

    mount_crm(spark, folder)
    tables = [C.melt_strings(read_table(spark, r), r, keep=["member_id"]) for r in resolve_tables(spark, CRM_PATTERN)]
    contacts = [("member_profiles", "email"), ("member_profiles", "mobile")]
    return personal_data_map(C.union_all(tables), contacts, *_span_detectors(spark))


# ---------------------------------------------------------------------------
# Custom rules.


def _rules(spark: SparkSession) -> DataFrame:
    return config_table(spark, "detection_rules")


def rule_definition_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which custom rules have a usable pattern; the others are quarantined."""
    from piilens.operators.rules import definition_check

    mount_crm(spark, folder)
    return definition_check(_rules(spark))


def rule_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid rule against its own examples, searched and as full matches."""
    from piilens.operators import rules as R

    mount_crm(spark, folder)
    return R.rule_examples(_rules(spark))


def rule_scan(spark: SparkSession, folder: str, mode: str = "search") -> DataFrame:
    """How often each enabled, valid rule fires per CRM column."""
    from piilens.operators import rules as R

    cells = unpivot_strings(spark, folder)
    return R.rule_scan(cells, R.enabled_valid_rules(_rules(spark)), mode)


def rule_scan_full(spark: SparkSession, folder: str) -> DataFrame:
    """How many values of each CRM column each enabled, valid rule matches from first to last character."""
    return rule_scan(spark, folder, mode="full")


# The two rules of the brand and category scans, as given.
BRAND_NAME_RULE = ("BRAND_NAME", r"(\b[A-Z]+[A-Za-z\s]+\b)")
CATEGORY_CODE_RULE = ("CATEGORY_CODE", r"\b\d{3}\b")


def rule_brand_name(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values hold a run of words starting with a capital letter."""
    from piilens.operators import rules as R

    return R.rule_scan(unpivot_strings(spark, folder), [BRAND_NAME_RULE])


def rule_category_code(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values hold a free-standing three-digit code."""
    from piilens.operators import rules as R

    return R.rule_scan(unpivot_strings(spark, folder), [CATEGORY_CODE_RULE])


# ---------------------------------------------------------------------------
# Named entities.


def _tagger_output(spark: SparkSession, folder: str) -> DataFrame:
    mount_crm(spark, folder)
    return config_table(spark, "tagger_output")


def ner_label_groups(spark: SparkSession, folder: str, entities=None, groups=None) -> DataFrame:
    """Model spans kept per requested entity whose label group holds their raw label.

    ``groups`` replaces the default list of ``(entity types, raw labels)`` pairs.
    """
    spans = _tagger_output(spark, folder)
    return ner.label_groups(spans, entities, groups).select("ticket_id", "span_no", "entity", "label")


def ner_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Model spans with raw labels renamed to report entity types."""
    spans = _tagger_output(spark, folder)
    return spans.select("ticket_id", "span_no", "label", ner.label_to_entity(F.col("label")).alias("entity_type"))


def _normalized(spark: SparkSession, folder: str, entities=None) -> DataFrame:
    spans = _tagger_output(spark, folder)
    return ner.normalize_spans(spans, entities)


def ner_span_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Model spans typed, grouped and rounded, ready for scoring."""
    return _normalized(spark, folder).select("ticket_id", "span_no", "entity_type", "start_pos", "end_pos", "score")


def ner_select_entities(spark: SparkSession, folder: str, entities=("PERSON",)) -> DataFrame:
    """Normalised model spans of the requested entity types only."""
    return _normalized(spark, folder, list(entities) if entities else None).select(
        "ticket_id", "span_no", "entity_type", "start_pos", "end_pos", "score"
    )


def ner_explain(spark: SparkSession, folder: str, recognizer: str = "ModelRecognizer") -> DataFrame:
    """Normalised model spans with the recognizer's explanation attached."""
    df = ner.explain(_normalized(spark, folder), recognizer)
    return df.select("ticket_id", "span_no", "entity_type", "start_pos", "end_pos", "score", "explanation")


def _tickets(spark: SparkSession, folder: str) -> DataFrame:
    mount_crm(spark, folder)
    return spread(crm_table(spark, "service_tickets"))


def ner_gazetteer_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw labelled spans of the built-in name-list tagger over ticket bodies."""
    from piilens.plans.spans import raw_spans

    tickets = _tickets(spark, folder)
    factory = ner.name_list_factory(config_table(spark, "ner_terms"))
    return raw_spans(tickets, ["ticket_id"], "body", factory)


def ner_fixed_score(spark: SparkSession, folder: str) -> DataFrame:
    """People and places in ticket bodies, every span scoring 0.85."""
    from piilens.plans.spans import fixed_score_spans

    tickets = _tickets(spark, folder)
    factory = ner.name_list_factory(config_table(spark, "ner_terms"))
    return fixed_score_spans(tickets, ["ticket_id"], "body", factory)


def _span_detectors(spark: SparkSession) -> tuple[list[D.Recognizer], ner.NameListFactory]:
    """The full detector set for span listings: recognizers, and the name list's tagger."""
    recs = full_recognizers(spark, enabled=[n for n in P.DETECTOR_NAMES if n != "ner_fixed_score"])
    return recs, ner.name_list_factory(config_table(spark, "ner_terms"))


def detect_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed, scored span of the full detector set in ticket bodies, with offsets."""
    from piilens.plans.spans import detector_spans

    tickets = _tickets(spark, folder)
    return detector_spans(tickets, ["ticket_id"], "body", *_span_detectors(spark))


def detect_spans_values(spark: SparkSession, folder: str, pattern: str = CRM_PATTERN) -> DataFrame:
    """Every span of the full detector set in each distinct value of every string column, with offsets."""
    from piilens.plans.evidence import value_spans

    mount_crm(spark, folder)
    return value_spans(C.unpivot_strings(spark, pattern), *_span_detectors(spark))


def finding_evidence(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` texts behind each CRM column's findings of a type that occur in the most cells."""
    from piilens.plans.evidence import commonest_texts

    return commonest_texts(unpivot_strings(spark, folder), *_span_detectors(spark), k=k)


def redact_tables(spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, target: str = "piilens_redacted") -> DataFrame:
    """Write a copy of each table of ``pattern`` with all detected personal data replaced by its type, and return the copies' cells.

    Copies go to database ``target`` as ``<schema>__<table>``; the source tables are only read.
    """
    from piilens.plans.redaction import redacted

    mount_crm(spark, folder)
    detectors = _span_detectors(spark)
    cells = []
    for ref in resolve_tables(spark, pattern):
        copy = P.save_table(redacted(spread(read_table(spark, ref)), *detectors), f"{target}.{ref.schema}__{ref.table}")
        cells.append(C.melt_strings(copy, ref))
    found = C.union_all(c for c in cells if c is not None)
    return found if found is not None else C.empty_cells(spark)


def ner_by_language(spark: SparkSession, folder: str, languages=None) -> DataFrame:
    """Each ticket tagged with its language's name list; tickets without one are marked."""
    from piilens.plans.spans import spans_by_language

    tickets = _tickets(spark, folder)
    factory = ner.language_factory(config_table(spark, "ner_terms"), languages)
    return spans_by_language(tickets, "ticket_id", "body", "lang", factory)


def ner_unsupported_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per language that no name list covers."""
    from piilens.plans.spans import languages_without_tagger

    return languages_without_tagger(ner_by_language(spark, folder))


def ner_profile_from_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ticket body column from an external model's stored spans."""
    from piilens.plans.from_spans import profile_from_spans

    tickets = _tickets(spark, folder)
    spans = ner.normalize_spans(config_table(spark, "tagger_output"))
    return profile_from_spans(tickets, spans, ("local", CRM_SCHEMA, "service_tickets", "body"), "ticket_id")


def _known_names(spark: SparkSession) -> DataFrame:
    """Stored model spans of ticket bodies, typed, as names to learn from."""
    spans = ner.normalize_spans(config_table(spark, "tagger_output"))
    return spans.select("ticket_id", "label", "entity_type", F.col("start_pos").alias("start"), F.col("end_pos").alias("end"))


def _trained_tagger(tickets: DataFrame):
    """A named-entity model trained on tickets and the names stored for them.

    Each model is kept as a table named for the content that it has learned
    from; the same tickets and names are learned once.
    """
    from piilens.plans import training

    spark = tickets.sparkSession
    raw = {entity: label for label, entity in ner.LABEL_TO_ENTITY.items()}
    names = _known_names(spark).withColumn("label", ner.label_to_entity(F.col("entity_type"), raw))
    content = tickets.select(F.xxhash64("ticket_id", "body").alias("row")).unionAll(names.select(F.xxhash64("ticket_id", "label", "start", "end")))
    read = content.agg(F.sum(F.col("row").cast("decimal(20,0)")), F.count("*")).first()
    table = report_table("tagger_" + hashlib.sha256(repr(tuple(read)).encode()).hexdigest()[:16])
    if not spark.catalog.tableExists(table):
        P.save_table(training.model_table(spark, training.train_tagger(tickets, names, "ticket_id", "body")), table)
    return training.stored_model(spark.table(table))


def ner_train_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Train a named-entity model on four fifths of the tickets and tag the others with it.

    Tickets whose id is divisible by 5 are held out. The model and its precision
    and recall per entity type are kept as tables ``ticket_tagger`` and
    ``ticket_tagger_quality``; :func:`piilens.plans.training.stored_model` loads the model again.
    """
    from piilens.plans import training
    from piilens.plans.spans import raw_spans, span_text

    tickets = _tickets(spark, folder)
    held_out = F.col("ticket_id") % 5 == 0
    model = _trained_tagger(tickets.where(~held_out))
    P.save_table(training.model_table(spark, model), report_table("ticket_tagger"))
    spans = ner.normalize_spans(raw_spans(tickets.where(held_out), ["ticket_id", "body"], "body", model))
    text = span_text(F.col("body"), F.col("start"), F.col("end")).alias("text")
    spans = materialize(spans.select("ticket_id", "start", "end", "entity_type", "score", text))
    known = _known_names(spark).where(held_out).join(tickets.where("body is not null"), "ticket_id", "left_semi")
    quality = training.tagger_quality(spans, known, ["ticket_id", "start", "end", "entity_type"])
    P.save_table(quality, report_table("ticket_tagger_quality"))
    return spans


def tagger_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Names in ticket bodies that an external model and the name list both find, and those only one finds."""
    from piilens.plans.comparison import compare_taggers
    from piilens.plans.spans import raw_spans

    tickets = _tickets(spark, folder).where("body is not null")
    listed = raw_spans(tickets, ["ticket_id"], "body", ner.name_list_factory(config_table(spark, "ner_terms")))
    stored = config_table(spark, "tagger_output").withColumnsRenamed({"start_pos": "start", "end_pos": "end"})
    # The hint keeps the ids of all tickets from being gathered on the driver.
    return compare_taggers(stored.join(tickets.hint("merge"), "ticket_id", "left_semi"), listed, "ticket_id")


def ner_tagger_inference(spark: SparkSession, folder: str, factory=None, failures: Observation | None = None) -> DataFrame:
    """A named-entity model over ticket bodies, loaded once per worker: spans with offsets and confidence.

    Without a ``factory`` of your own, the model is trained on the names stored for the tickets. ``failures``
    learns how many texts it failed on.
    """
    from piilens.plans.spans import raw_spans, span_text

    tickets = _tickets(spark, folder)
    spans = raw_spans(tickets, ["ticket_id", "body"], "body", factory or _trained_tagger(tickets), failures)
    return spans.select(
        "ticket_id", "label", "start", "end", "score", span_text(F.col("body"), F.col("start"), F.col("end")).alias("text")
    )


def ner_model_profile(
    spark: SparkSession, folder: str, factory=None, sample_size: int | None = C.SAMPLE_SIZE, failures: Observation | None = None
) -> DataFrame:
    """Profile of CRM cells with a named-entity model as the only detector.

    ``sample_size=None`` reads every row. Without a ``factory`` of your own, the
    model is trained on the names stored for the tickets. ``failures`` learns how many cells it failed on.
    """
    tickets = _tickets(spark, folder)
    cells = sample_cells(spark, folder, sample_size=sample_size)
    factory = factory or _trained_tagger(tickets)
    return sort_summary(summary(P.tagger_profile_aggregates(cells, factory, failures=failures)))


# ---------------------------------------------------------------------------
# Failure isolation and user detectors.


def isolate_errors(
    spark: SparkSession, folder: str, factory=None, pattern: str = CRM_PATTERN, sample_size: int | None = None
) -> DataFrame:
    """Tag all CRM cells, or those of ``sample_size`` rows a table, and count per column the cells whose analysis failed.

    A text on which the model (``factory``, by default the name list) raises gets
    no detections and is counted, while the scan goes on.
    """
    from piilens.plans.failures import failures_per_column

    cells = sample_cells(spark, folder, pattern, sample_size)
    factory = factory or ner.name_list_factory(config_table(spark, "ner_terms"))
    return failures_per_column(cells, factory)


def custom_recognizer(
    spark: SparkSession, folder: str, pattern: str = CRM_PATTERN, sample_size: int | None = None
) -> DataFrame:
    """Profile of all CRM cells, or those of ``sample_size`` rows a table, with a user's identity-card detector beside the built-in ones."""
    from piilens.plans.custom import identity_card_recognizer

    cells = sample_cells(spark, folder, pattern, sample_size)
    return P.profile(cells, full_recognizers(spark, extra=[identity_card_recognizer()]), distinct=sample_size is None)
