-- Reference SQL for upsert_category_sales, over views named after the stored tables.
WITH t0 AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT country_id, quarter, category_id, total_units_sold, total_revenue, batch_id, row_no FROM t0
