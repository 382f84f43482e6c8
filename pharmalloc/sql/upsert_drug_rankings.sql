-- Reference SQL for upsert_drug_rankings, over views named after the stored tables.
WITH t0 AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT country_id, quarter, drug_id, category_id, rank, batch_id, row_no FROM t0
