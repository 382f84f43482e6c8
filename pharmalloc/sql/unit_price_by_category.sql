-- Reference SQL for unit_price_by_category, over views named after the stored tables.
WITH s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT category_id, quarter, CAST(sum(total_revenue) AS DOUBLE) AS revenue, CAST(sum(total_units_sold) AS BIGINT) AS units,
       CAST(sum(total_revenue) AS DOUBLE) / sum(total_units_sold) AS unit_price, count(*) AS markets
FROM s WHERE total_revenue IS NOT NULL AND total_units_sold > 0
GROUP BY category_id, quarter
