-- Reference SQL for upsert_sales_our_company, over views named after the stored tables.
WITH t0 AS (
  SELECT t.* FROM sales_our_company t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id, t.country_id, t.quarter
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT drug_id, country_id, quarter, units_sold, revenue, batch_id, row_no FROM t0
