-- Reference SQL for rankings_category_fallback, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
d AS (
  SELECT t.* FROM drugs t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT r.country_id, r.quarter, r.drug_id, coalesce(r.category_id, d.category_id) AS category_id,
       d.category_id AS drug_category_id,
       CASE WHEN r.category_id IS NOT NULL THEN 'ranking' WHEN d.category_id IS NOT NULL THEN 'drug' ELSE 'none' END AS source,
       coalesce(r.category_id IS NOT NULL AND d.category_id IS NOT NULL AND r.category_id <> d.category_id, false) AS mismatch
FROM r LEFT JOIN d ON d.drug_id = r.drug_id
