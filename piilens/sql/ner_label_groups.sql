-- Model spans kept for each entity whose label group holds their raw label (default groups).
SELECT ticket_id, span_no, g.entity, label
FROM tagger_output
JOIN (VALUES ('LOCATION', 'LOC'), ('LOCATION', 'LOCATION'), ('PERSON', 'PER'), ('PERSON', 'PERSON'), ('ORGANIZATION', 'ORG')) AS g(entity, raw_label)
  ON tagger_output.label = g.raw_label
