-- Normalised model spans of entity type PERSON only.
SELECT ticket_id, span_no, 'PERSON' AS entity_type, start_pos, end_pos, CAST(round(CAST(score AS DECIMAL(18, 6)), 2) AS DOUBLE) AS score
FROM tagger_output
WHERE label IN ('PER', 'PERSON')
