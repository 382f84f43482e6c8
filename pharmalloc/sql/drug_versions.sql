-- Reference SQL for drug_versions, over views named after the stored tables.
WITH t AS (
  SELECT s.*, c.modified_at,
         row_number() OVER (PARTITION BY s.drug_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS pos,
         lag(s.drug_name) OVER (PARTITION BY s.drug_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS p_drug_name,
         lag(s.category_id) OVER (PARTITION BY s.drug_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS p_category_id,
         lag(s.company_id) OVER (PARTITION BY s.drug_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS p_company_id,
         lag(s.approval_status) OVER (PARTITION BY s.drug_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS p_approval_status,
         lag(s.is_active) OVER (PARTITION BY s.drug_id ORDER BY c.modified_at NULLS FIRST, s.batch_id, s.row_no) AS p_is_active
  FROM drugs s LEFT JOIN archive_catalog c ON c.archive_key = s.batch_id),
v AS (SELECT * FROM t WHERE pos = 1 OR p_drug_name IS DISTINCT FROM drug_name OR p_category_id IS DISTINCT FROM category_id OR p_company_id IS DISTINCT FROM company_id OR p_approval_status IS DISTINCT FROM approval_status OR p_is_active IS DISTINCT FROM is_active)
SELECT drug_id, CAST(row_number() OVER (PARTITION BY drug_id ORDER BY pos) AS INTEGER) AS version,
       drug_name, category_id, company_id, approval_status, is_active, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY drug_id ORDER BY pos) AS valid_to
FROM v
