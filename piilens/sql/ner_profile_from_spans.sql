-- Score of service_tickets.body per entity type from stored model spans: best span per ticket, summed over non-null bodies.
WITH spans AS (
  SELECT ticket_id,
         CASE label WHEN 'PER' THEN 'PERSON' WHEN 'LOC' THEN 'LOCATION' WHEN 'ORG' THEN 'ORGANIZATION' ELSE label END AS entity_type,
         CAST(round(CAST(score AS DECIMAL(18, 6)), 2) AS DOUBLE) AS score
  FROM tagger_output WHERE label IN ('LOC', 'LOCATION', 'PER', 'PERSON', 'ORG')
), tickets AS (
  SELECT ticket_id FROM service_tickets WHERE body IS NOT NULL
), best AS (
  SELECT s.ticket_id, entity_type, max(score) AS score FROM spans s JOIN tickets t ON s.ticket_id = t.ticket_id GROUP BY ALL
)
SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'body' AS column_name, entity_type,
       sum(score) / (SELECT count(*) FROM tickets) AS score, max(score) AS max_score
FROM best GROUP BY entity_type
ORDER BY entity_type
