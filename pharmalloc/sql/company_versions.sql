-- Reference SQL for company_versions, over views named after the stored tables.
WITH t AS (
  SELECT s.*, c.modified_at,
         row_number() OVER (PARTITION BY s.company_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS pos,
         lag(s.company_name) OVER (PARTITION BY s.company_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS pn,
         lag(s.is_active) OVER (PARTITION BY s.company_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS pa
  FROM companies s LEFT JOIN archive_catalog c ON c.archive_key = s.batch_id),
v AS (SELECT * FROM t WHERE pos = 1 OR pn IS DISTINCT FROM company_name OR pa IS DISTINCT FROM is_active)
SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY pos) AS INTEGER) AS version,
       company_name, is_active, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY company_id ORDER BY pos) AS valid_to,
       lead(modified_at) OVER (PARTITION BY company_id ORDER BY pos) IS NULL AS is_current
FROM v
