-- Which shared-table columns hold emails, IP addresses, URLs or phone numbers, on a sample of 100 rows per table.
WITH s_region AS (SELECT "r_name" FROM region ORDER BY md5(concat_ws('|', CAST("r_regionkey" AS VARCHAR), CAST("r_name" AS VARCHAR))), "r_name" ASC NULLS FIRST LIMIT 100),
s_nation AS (SELECT "n_name" FROM nation ORDER BY md5(concat_ws('|', CAST("n_nationkey" AS VARCHAR), CAST("n_name" AS VARCHAR), CAST("n_regionkey" AS VARCHAR))), "n_name" ASC NULLS FIRST LIMIT 100),
s_customer AS (SELECT "c_name", "c_mktsegment" FROM customer ORDER BY md5(concat_ws('|', CAST("c_custkey" AS VARCHAR), CAST("c_name" AS VARCHAR), CAST("c_nationkey" AS VARCHAR), CAST("c_mktsegment" AS VARCHAR))), "c_name" ASC NULLS FIRST, "c_mktsegment" ASC NULLS FIRST LIMIT 100),
s_supplier AS (SELECT "s_name" FROM supplier ORDER BY md5(concat_ws('|', CAST("s_suppkey" AS VARCHAR), CAST("s_name" AS VARCHAR), CAST("s_nationkey" AS VARCHAR))), "s_name" ASC NULLS FIRST LIMIT 100),
s_part AS (SELECT "p_name", "p_brand", "p_type" FROM part ORDER BY md5(concat_ws('|', CAST("p_partkey" AS VARCHAR), CAST("p_name" AS VARCHAR), CAST("p_brand" AS VARCHAR), CAST("p_type" AS VARCHAR), CAST("p_size" AS VARCHAR))), "p_name" ASC NULLS FIRST, "p_brand" ASC NULLS FIRST, "p_type" ASC NULLS FIRST LIMIT 100),
s_orders AS (SELECT "o_orderstatus", "o_orderpriority" FROM orders ORDER BY md5(concat_ws('|', CAST("o_orderkey" AS VARCHAR), CAST("o_custkey" AS VARCHAR), CAST("o_orderstatus" AS VARCHAR), CAST("o_orderpriority" AS VARCHAR))), "o_orderstatus" ASC NULLS FIRST, "o_orderpriority" ASC NULLS FIRST LIMIT 100),
s_lineitem AS (SELECT "l_returnflag", "l_linestatus" FROM lineitem ORDER BY md5(concat_ws('|', CAST("l_orderkey" AS VARCHAR), CAST("l_partkey" AS VARCHAR), CAST("l_suppkey" AS VARCHAR), CAST("l_linenumber" AS VARCHAR), CAST("l_returnflag" AS VARCHAR), CAST("l_linestatus" AS VARCHAR))), "l_returnflag" ASC NULLS FIRST, "l_linestatus" ASC NULLS FIRST LIMIT 100),
s_events AS (SELECT "event_type", "props" FROM events ORDER BY md5(concat_ws('|', CAST("event_id" AS VARCHAR), CAST("user_id" AS VARCHAR), CAST("event_type" AS VARCHAR), CAST("props" AS VARCHAR))), "event_type" ASC NULLS FIRST, "props" ASC NULLS FIRST LIMIT 100),
s_documents AS (SELECT "text", "lang", "source" FROM documents ORDER BY md5(concat_ws('|', CAST("doc_id" AS VARCHAR), CAST("text" AS VARCHAR), CAST("lang" AS VARCHAR), CAST("source" AS VARCHAR), CAST("n_chars" AS VARCHAR))), "text" ASC NULLS FIRST, "lang" ASC NULLS FIRST, "source" ASC NULLS FIRST LIMIT 100),
s_pages AS (SELECT "url", "html" FROM pages ORDER BY md5(concat_ws('|', CAST("page_id" AS VARCHAR), CAST("url" AS VARCHAR), CAST("html" AS VARCHAR))), "url" ASC NULLS FIRST, "html" ASC NULLS FIRST LIMIT 100),
s_benchmark AS (SELECT "text" FROM benchmark ORDER BY md5(concat_ws('|', CAST("item_id" AS VARCHAR), CAST("text" AS VARCHAR))), "text" ASC NULLS FIRST LIMIT 100),
s_conversations AS (SELECT "role", "text" FROM conversations ORDER BY md5(concat_ws('|', CAST("conv_id" AS VARCHAR), CAST("turn" AS VARCHAR), CAST("role" AS VARCHAR), CAST("text" AS VARCHAR))), "role" ASC NULLS FIRST, "text" ASC NULLS FIRST LIMIT 100),
cells AS (
  SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'region' AS table_name, 'r_name' AS column_name, CAST("r_name" AS VARCHAR) AS string_value FROM s_region
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'nation' AS table_name, 'n_name' AS column_name, CAST("n_name" AS VARCHAR) AS string_value FROM s_nation
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'customer' AS table_name, 'c_name' AS column_name, CAST("c_name" AS VARCHAR) AS string_value FROM s_customer UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'customer' AS table_name, 'c_mktsegment' AS column_name, CAST("c_mktsegment" AS VARCHAR) AS string_value FROM s_customer
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'supplier' AS table_name, 's_name' AS column_name, CAST("s_name" AS VARCHAR) AS string_value FROM s_supplier
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'part' AS table_name, 'p_name' AS column_name, CAST("p_name" AS VARCHAR) AS string_value FROM s_part UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'part' AS table_name, 'p_brand' AS column_name, CAST("p_brand" AS VARCHAR) AS string_value FROM s_part UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'part' AS table_name, 'p_type' AS column_name, CAST("p_type" AS VARCHAR) AS string_value FROM s_part
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'orders' AS table_name, 'o_orderstatus' AS column_name, CAST("o_orderstatus" AS VARCHAR) AS string_value FROM s_orders UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'orders' AS table_name, 'o_orderpriority' AS column_name, CAST("o_orderpriority" AS VARCHAR) AS string_value FROM s_orders
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'lineitem' AS table_name, 'l_returnflag' AS column_name, CAST("l_returnflag" AS VARCHAR) AS string_value FROM s_lineitem UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'lineitem' AS table_name, 'l_linestatus' AS column_name, CAST("l_linestatus" AS VARCHAR) AS string_value FROM s_lineitem
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'events' AS table_name, 'event_type' AS column_name, CAST("event_type" AS VARCHAR) AS string_value FROM s_events UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'events' AS table_name, 'props' AS column_name, CAST("props" AS VARCHAR) AS string_value FROM s_events
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'documents' AS table_name, 'text' AS column_name, CAST("text" AS VARCHAR) AS string_value FROM s_documents UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'documents' AS table_name, 'lang' AS column_name, CAST("lang" AS VARCHAR) AS string_value FROM s_documents UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'documents' AS table_name, 'source' AS column_name, CAST("source" AS VARCHAR) AS string_value FROM s_documents
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'pages' AS table_name, 'url' AS column_name, CAST("url" AS VARCHAR) AS string_value FROM s_pages UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'pages' AS table_name, 'html' AS column_name, CAST("html" AS VARCHAR) AS string_value FROM s_pages
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'benchmark' AS table_name, 'text' AS column_name, CAST("text" AS VARCHAR) AS string_value FROM s_benchmark
  UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'conversations' AS table_name, 'role' AS column_name, CAST("role" AS VARCHAR) AS string_value FROM s_conversations UNION ALL SELECT 'local' AS table_catalog, 'testdata' AS table_schema, 'conversations' AS table_name, 'text' AS column_name, CAST("text" AS VARCHAR) AS string_value FROM s_conversations
),
texts AS (
  SELECT *, table_name || ' ' || column_name || ': ' || string_value AS text FROM cells WHERE string_value IS NOT NULL
), denominators AS (
  SELECT table_catalog, table_schema, table_name, column_name, count(*) AS n FROM texts GROUP BY ALL
), hits AS (
  SELECT table_catalog, table_schema, table_name, column_name, 'EMAIL_ADDRESS' AS entity_type, 1.00 AS type_score,
         count(*) FILTER (WHERE regexp_matches(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS h FROM texts GROUP BY ALL
  UNION ALL
  SELECT table_catalog, table_schema, table_name, column_name, 'IP_ADDRESS', 0.60,
         count(*) FILTER (WHERE regexp_matches(text, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}')) FROM texts GROUP BY ALL
  UNION ALL
  SELECT table_catalog, table_schema, table_name, column_name, 'URL', 0.60,
         count(*) FILTER (WHERE regexp_matches(text, 'https?://[^ <>]+')) FROM texts GROUP BY ALL
  UNION ALL
  SELECT table_catalog, table_schema, table_name, column_name, 'PHONE_NUMBER', 0.40,
         count(*) FILTER (WHERE regexp_matches(text, '\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}')) FROM texts GROUP BY ALL
)
SELECT table_catalog, table_schema, table_name, column_name, entity_type, CAST(h * type_score AS DOUBLE) / n AS score, CAST(type_score AS DOUBLE) AS max_score
FROM hits JOIN denominators USING (table_catalog, table_schema, table_name, column_name)
WHERE h > 0
ORDER BY table_name, column_name, entity_type, table_catalog, table_schema
