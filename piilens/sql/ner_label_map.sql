-- Model spans with raw labels PER, LOC and ORG renamed; other labels unchanged.
SELECT ticket_id, span_no, label,
       CASE label WHEN 'PER' THEN 'PERSON' WHEN 'LOC' THEN 'LOCATION' WHEN 'ORG' THEN 'ORGANIZATION' ELSE label END AS entity_type
FROM tagger_output
