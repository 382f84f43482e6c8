-- Reference SQL for category_revenue_summary, over views named after the stored tables.
WITH s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
cat AS (
  SELECT t.* FROM categories t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
cn AS (
  SELECT t.* FROM countries t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT s.country_id, cn.country_name, s.quarter, s.category_id, cat.category_name,
       CAST(s.total_revenue AS DOUBLE) AS total_revenue
FROM s LEFT JOIN cat ON cat.category_id = s.category_id LEFT JOIN cn ON cn.country_id = s.country_id
