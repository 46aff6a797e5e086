"""Expected-result SQL (DuckDB dialect) for record scans and landed-page ingestion."""

from __future__ import annotations

LIVE_RECORDS_SQL = """
SELECT module, id, payload, modified_time, extracted_at, is_deleted FROM crm_records
WHERE module IN ('Tasks', 'Calls', 'Events') AND NOT is_deleted
"""

MODULE_CENSUS_SQL = """
WITH expected AS (SELECT unnest(['Leads', 'Contacts', 'Accounts', 'Deals', 'DealHistory',
  'Tasks', 'Calls', 'Events', 'Campaigns', 'Notes', 'Marketing_Expense', 'Quotes']) AS module)
SELECT e.module, count(r.id) > 0 AS present, count(r.id) AS records
FROM expected e LEFT JOIN crm_records r ON r.module = e.module AND NOT r.is_deleted
GROUP BY e.module
"""

FIELD_CATALOG_SQL = """
SELECT module, field, records, CAST(rank AS INTEGER) AS rank FROM (
  SELECT module, field, count(*) AS records,
    row_number() OVER (PARTITION BY module ORDER BY count(*) DESC, field) AS rank
  FROM (SELECT module, unnest(json_keys(payload)) AS field FROM crm_records)
  GROUP BY module, field)
WHERE rank <= 50
"""

FIELD_PROFILE_SQL = """
SELECT 'Deals' AS module, field, value, count(*) AS records FROM (
  SELECT 'Created_Time' AS field, json_extract_string(payload, '$.Created_Time') AS value
  FROM crm_records WHERE module = 'Deals' AND NOT is_deleted
  UNION ALL
  SELECT 'Lost_Reason', json_extract_string(payload, '$.Lost_Reason')
  FROM crm_records WHERE module = 'Deals' AND NOT is_deleted
  UNION ALL
  SELECT 'Financial_Year', json_extract_string(payload, '$.Financial_Year')
  FROM crm_records WHERE module = 'Deals' AND NOT is_deleted)
GROUP BY field, value
"""

_PAGES = """
SELECT run_id, module, page_no, min(fetched_at) AS fetched_at, max(body) AS body
FROM landed_pages WHERE kind = '{kind}' GROUP BY run_id, module, page_no
"""

INGEST_RECORD_PAGES_SQL = f"""
SELECT run_id, module, page_no, CAST(idx - 1 AS INTEGER) AS pos,
  json_extract_string(e, '$.id') AS id, CAST(e AS VARCHAR) AS record
FROM (SELECT run_id, module, page_no, unnest(arr) AS e, generate_subscripts(arr, 1) AS idx
      FROM (SELECT run_id, module, page_no,
              CAST(json_extract(NULLIF(body, ''), '$.data') AS JSON[]) AS arr
            FROM ({_PAGES.format(kind='upsert')})))
"""

INGEST_DELETE_PAGES_SQL = f"""
SELECT DISTINCT run_id, module, json_extract_string(e, '$.id') AS id
FROM (SELECT run_id, module,
        unnest(CAST(json_extract(NULLIF(body, ''), '$.data') AS JSON[])) AS e
      FROM ({_PAGES.format(kind='delete')}))
WHERE json_extract_string(e, '$.id') IS NOT NULL
"""

INGEST_USER_PAGES_SQL = """
SELECT run_id, page_no, CAST(idx - 1 AS INTEGER) AS pos,
  json_extract_string(e, '$.id') AS id, CAST(e AS VARCHAR) AS payload
FROM (SELECT run_id, page_no, unnest(arr) AS e, generate_subscripts(arr, 1) AS idx
      FROM (SELECT run_id, page_no,
              CAST(json_extract(NULLIF(max(body), ''), '$.users') AS JSON[]) AS arr
            FROM user_pages GROUP BY run_id, page_no))
"""

LAND_RECORDS_ENVELOPE_SQL = f"""
SELECT run_id, module, page_no, CAST(idx - 1 AS INTEGER) AS pos,
  json_extract_string(e, '$.id') AS id, CAST(e AS VARCHAR) AS payload,
  COALESCE(NULLIF(json_extract_string(e, '$.Modified_Time'), ''),
           json_extract_string(e, '$.Change_Log_Time__s')) AS modified_time,
  timezone('UTC', fetched_at) AS extracted_at, false AS is_deleted
FROM (SELECT run_id, module, page_no, fetched_at, unnest(arr) AS e,
        generate_subscripts(arr, 1) AS idx
      FROM (SELECT run_id, module, page_no, fetched_at,
              CAST(json_extract(NULLIF(body, ''), '$.data') AS JSON[]) AS arr
            FROM ({_PAGES.format(kind='upsert')})))
"""
