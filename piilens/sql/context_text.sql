-- Analysis text '<table> <column>: <value>' of every sampled CRM cell.
WITH s_member_profiles AS (SELECT "member_no", "full_name", "name_local", "email", "mobile", "birth_date", "gender", "address_line", "district", "country_code", "id_doc_no", "preferred_lang", "remarks", "source_system" FROM member_profiles ORDER BY md5(concat_ws('|', CAST("member_id" AS VARCHAR), CAST("member_no" AS VARCHAR), CAST("full_name" AS VARCHAR), CAST("name_local" AS VARCHAR), CAST("email" AS VARCHAR), CAST("mobile" AS VARCHAR), CAST("birth_date" AS VARCHAR), CAST("gender" AS VARCHAR), CAST("address_line" AS VARCHAR), CAST("district" AS VARCHAR), CAST("country_code" AS VARCHAR), CAST("id_doc_no" AS VARCHAR), CAST("preferred_lang" AS VARCHAR), CAST("remarks" AS VARCHAR), CAST("source_system" AS VARCHAR))), "member_no" ASC NULLS FIRST, "full_name" ASC NULLS FIRST, "name_local" ASC NULLS FIRST, "email" ASC NULLS FIRST, "mobile" ASC NULLS FIRST, "birth_date" ASC NULLS FIRST, "gender" ASC NULLS FIRST, "address_line" ASC NULLS FIRST, "district" ASC NULLS FIRST, "country_code" ASC NULLS FIRST, "id_doc_no" ASC NULLS FIRST, "preferred_lang" ASC NULLS FIRST, "remarks" ASC NULLS FIRST, "source_system" ASC NULLS FIRST LIMIT 100),
s_txn_lines AS (SELECT "store_code", "brand_desc", "category_code", "sku", "currency", "payment_ref", "cashier_note" FROM txn_lines ORDER BY md5(concat_ws('|', CAST("txn_id" AS VARCHAR), CAST("line_no" AS VARCHAR), CAST("member_id" AS VARCHAR), CAST("store_code" AS VARCHAR), CAST("brand_desc" AS VARCHAR), CAST("category_code" AS VARCHAR), CAST("sku" AS VARCHAR), CAST("qty" AS VARCHAR), CAST("currency" AS VARCHAR), CAST("payment_ref" AS VARCHAR), CAST("cashier_note" AS VARCHAR))), "store_code" ASC NULLS FIRST, "brand_desc" ASC NULLS FIRST, "category_code" ASC NULLS FIRST, "sku" ASC NULLS FIRST, "currency" ASC NULLS FIRST, "payment_ref" ASC NULLS FIRST, "cashier_note" ASC NULLS FIRST LIMIT 100),
s_datamart_snapshot AS (SELECT "tier", "segment", "home_store", "contact_channel", "contact_value", "consent_json" FROM datamart_snapshot ORDER BY md5(concat_ws('|', CAST("snapshot_id" AS VARCHAR), CAST("member_id" AS VARCHAR), CAST("tier" AS VARCHAR), CAST("segment" AS VARCHAR), CAST("home_store" AS VARCHAR), CAST("visits_12m" AS VARCHAR), CAST("contact_channel" AS VARCHAR), CAST("contact_value" AS VARCHAR), CAST("consent_json" AS VARCHAR))), "tier" ASC NULLS FIRST, "segment" ASC NULLS FIRST, "home_store" ASC NULLS FIRST, "contact_channel" ASC NULLS FIRST, "contact_value" ASC NULLS FIRST, "consent_json" ASC NULLS FIRST LIMIT 100),
s_service_tickets AS (SELECT "channel", "subject", "body", "lang", "agent_code" FROM service_tickets ORDER BY md5(concat_ws('|', CAST("ticket_id" AS VARCHAR), CAST("member_id" AS VARCHAR), CAST("channel" AS VARCHAR), CAST("subject" AS VARCHAR), CAST("body" AS VARCHAR), CAST("lang" AS VARCHAR), CAST("agent_code" AS VARCHAR))), "channel" ASC NULLS FIRST, "subject" ASC NULLS FIRST, "body" ASC NULLS FIRST, "lang" ASC NULLS FIRST, "agent_code" ASC NULLS FIRST LIMIT 100),
s_web_requests AS (SELECT "session_key", "client_ip", "user_agent", "url", "referrer" FROM web_requests ORDER BY md5(concat_ws('|', CAST("request_id" AS VARCHAR), CAST("session_key" AS VARCHAR), CAST("member_id" AS VARCHAR), CAST("client_ip" AS VARCHAR), CAST("user_agent" AS VARCHAR), CAST("url" AS VARCHAR), CAST("referrer" AS VARCHAR), CAST("status_code" AS VARCHAR), CAST("bytes_sent" AS VARCHAR))), "session_key" ASC NULLS FIRST, "client_ip" ASC NULLS FIRST, "user_agent" ASC NULLS FIRST, "url" ASC NULLS FIRST, "referrer" ASC NULLS FIRST LIMIT 100),
cells AS (
  SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'member_no' AS column_name, CAST("member_no" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'full_name' AS column_name, CAST("full_name" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'name_local' AS column_name, CAST("name_local" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'email' AS column_name, CAST("email" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'mobile' AS column_name, CAST("mobile" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'birth_date' AS column_name, CAST("birth_date" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'gender' AS column_name, CAST("gender" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'address_line' AS column_name, CAST("address_line" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'district' AS column_name, CAST("district" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'country_code' AS column_name, CAST("country_code" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'id_doc_no' AS column_name, CAST("id_doc_no" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'preferred_lang' AS column_name, CAST("preferred_lang" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'remarks' AS column_name, CAST("remarks" AS VARCHAR) AS string_value FROM s_member_profiles UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'member_profiles' AS table_name, 'source_system' AS column_name, CAST("source_system" AS VARCHAR) AS string_value FROM s_member_profiles
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'store_code' AS column_name, CAST("store_code" AS VARCHAR) AS string_value FROM s_txn_lines UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'brand_desc' AS column_name, CAST("brand_desc" AS VARCHAR) AS string_value FROM s_txn_lines UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'category_code' AS column_name, CAST("category_code" AS VARCHAR) AS string_value FROM s_txn_lines UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'sku' AS column_name, CAST("sku" AS VARCHAR) AS string_value FROM s_txn_lines UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'currency' AS column_name, CAST("currency" AS VARCHAR) AS string_value FROM s_txn_lines UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'payment_ref' AS column_name, CAST("payment_ref" AS VARCHAR) AS string_value FROM s_txn_lines UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'txn_lines' AS table_name, 'cashier_note' AS column_name, CAST("cashier_note" AS VARCHAR) AS string_value FROM s_txn_lines
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'tier' AS column_name, CAST("tier" AS VARCHAR) AS string_value FROM s_datamart_snapshot UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'segment' AS column_name, CAST("segment" AS VARCHAR) AS string_value FROM s_datamart_snapshot UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'home_store' AS column_name, CAST("home_store" AS VARCHAR) AS string_value FROM s_datamart_snapshot UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'contact_channel' AS column_name, CAST("contact_channel" AS VARCHAR) AS string_value FROM s_datamart_snapshot UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'contact_value' AS column_name, CAST("contact_value" AS VARCHAR) AS string_value FROM s_datamart_snapshot UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'datamart_snapshot' AS table_name, 'consent_json' AS column_name, CAST("consent_json" AS VARCHAR) AS string_value FROM s_datamart_snapshot
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'channel' AS column_name, CAST("channel" AS VARCHAR) AS string_value FROM s_service_tickets UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'subject' AS column_name, CAST("subject" AS VARCHAR) AS string_value FROM s_service_tickets UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'body' AS column_name, CAST("body" AS VARCHAR) AS string_value FROM s_service_tickets UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'lang' AS column_name, CAST("lang" AS VARCHAR) AS string_value FROM s_service_tickets UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'service_tickets' AS table_name, 'agent_code' AS column_name, CAST("agent_code" AS VARCHAR) AS string_value FROM s_service_tickets
  UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'session_key' AS column_name, CAST("session_key" AS VARCHAR) AS string_value FROM s_web_requests UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'client_ip' AS column_name, CAST("client_ip" AS VARCHAR) AS string_value FROM s_web_requests UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'user_agent' AS column_name, CAST("user_agent" AS VARCHAR) AS string_value FROM s_web_requests UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'url' AS column_name, CAST("url" AS VARCHAR) AS string_value FROM s_web_requests UNION ALL SELECT 'local' AS table_catalog, 'crm_silver' AS table_schema, 'web_requests' AS table_name, 'referrer' AS column_name, CAST("referrer" AS VARCHAR) AS string_value FROM s_web_requests
)
SELECT *, table_name || ' ' || column_name || ': ' || string_value AS text FROM cells
