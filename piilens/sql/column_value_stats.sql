-- Cells, non-null values and distinct non-null values per CRM column.
WITH cells AS (
  SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'member_no' AS column_name, CAST("member_no" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'full_name' AS column_name, CAST("full_name" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'name_local' AS column_name, CAST("name_local" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'email' AS column_name, CAST("email" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'mobile' AS column_name, CAST("mobile" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'birth_date' AS column_name, CAST("birth_date" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'gender' AS column_name, CAST("gender" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'address_line' AS column_name, CAST("address_line" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'district' AS column_name, CAST("district" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'country_code' AS column_name, CAST("country_code" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'id_doc_no' AS column_name, CAST("id_doc_no" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'preferred_lang' AS column_name, CAST("preferred_lang" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'remarks' AS column_name, CAST("remarks" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'source_system' AS column_name, CAST("source_system" AS VARCHAR) AS string_value FROM member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'store_code' AS column_name, CAST("store_code" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'brand_desc' AS column_name, CAST("brand_desc" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'category_code' AS column_name, CAST("category_code" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'sku' AS column_name, CAST("sku" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'currency' AS column_name, CAST("currency" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'payment_ref' AS column_name, CAST("payment_ref" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'cashier_note' AS column_name, CAST("cashier_note" AS VARCHAR) AS string_value FROM txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'tier' AS column_name, CAST("tier" AS VARCHAR) AS string_value FROM datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'segment' AS column_name, CAST("segment" AS VARCHAR) AS string_value FROM datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'home_store' AS column_name, CAST("home_store" AS VARCHAR) AS string_value FROM datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'contact_channel' AS column_name, CAST("contact_channel" AS VARCHAR) AS string_value FROM datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'contact_value' AS column_name, CAST("contact_value" AS VARCHAR) AS string_value FROM datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'consent_json' AS column_name, CAST("consent_json" AS VARCHAR) AS string_value FROM datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'channel' AS column_name, CAST("channel" AS VARCHAR) AS string_value FROM service_tickets
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'subject' AS column_name, CAST("subject" AS VARCHAR) AS string_value FROM service_tickets
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'body' AS column_name, CAST("body" AS VARCHAR) AS string_value FROM service_tickets
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'lang' AS column_name, CAST("lang" AS VARCHAR) AS string_value FROM service_tickets
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'agent_code' AS column_name, CAST("agent_code" AS VARCHAR) AS string_value FROM service_tickets
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'session_key' AS column_name, CAST("session_key" AS VARCHAR) AS string_value FROM web_requests
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'client_ip' AS column_name, CAST("client_ip" AS VARCHAR) AS string_value FROM web_requests
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'user_agent' AS column_name, CAST("user_agent" AS VARCHAR) AS string_value FROM web_requests
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'url' AS column_name, CAST("url" AS VARCHAR) AS string_value FROM web_requests
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'referrer' AS column_name, CAST("referrer" AS VARCHAR) AS string_value FROM web_requests
)
SELECT table_catalog, table_schema, table_name, column_name, count(*) AS cell_count, count(string_value) AS value_count, count(DISTINCT string_value) AS distinct_count FROM cells GROUP BY ALL
