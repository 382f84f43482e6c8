-- Reference SQL for revenue_rollup, over views named after the stored tables.
WITH s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
cn AS (
  SELECT t.* FROM countries t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
, j AS (SELECT s.quarter, cn.region_id, s.country_id, s.category_id, s.total_revenue
           FROM s LEFT JOIN cn ON cn.country_id = s.country_id)
SELECT 'category' AS level, quarter, region_id, country_id, category_id, CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) AS total_revenue
FROM j GROUP BY quarter, region_id, country_id, category_id
UNION ALL
SELECT 'country', quarter, region_id, country_id, NULL, CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) FROM j GROUP BY quarter, region_id, country_id
UNION ALL
SELECT 'region', quarter, region_id, NULL, NULL, CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) FROM j GROUP BY quarter, region_id
UNION ALL
SELECT 'all', quarter, NULL, NULL, NULL, CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) FROM j GROUP BY quarter
