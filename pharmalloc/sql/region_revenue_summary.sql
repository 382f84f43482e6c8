-- Reference SQL for region_revenue_summary, over views named after the stored tables.
WITH s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
cn AS (
  SELECT t.* FROM countries t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
rg AS (
  SELECT t.* FROM regions t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.region_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT cn.region_id, any_value(rg.region_name) AS region_name, s.quarter,
       CAST(coalesce(sum(s.total_revenue), 0) AS DOUBLE) AS total_revenue, count(DISTINCT s.country_id) AS countries
FROM s LEFT JOIN cn ON cn.country_id = s.country_id LEFT JOIN rg ON rg.region_id = cn.region_id
GROUP BY cn.region_id, s.quarter
