-- Distinct values of txn_lines.brand_desc, compared exactly; null is one row.
SELECT DISTINCT brand_desc AS value FROM txn_lines
