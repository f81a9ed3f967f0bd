-- Model spans typed by the default label groups and label map, scores rounded to two decimals.
SELECT ticket_id, span_no,
       CASE label WHEN 'PER' THEN 'PERSON' WHEN 'LOC' THEN 'LOCATION' WHEN 'ORG' THEN 'ORGANIZATION' ELSE label END AS entity_type,
       start_pos, end_pos, CAST(round(CAST(score AS DECIMAL(18, 6)), 2) AS DOUBLE) AS score
FROM tagger_output
WHERE label IN ('LOC', 'LOCATION', 'PER', 'PERSON', 'ORG')
