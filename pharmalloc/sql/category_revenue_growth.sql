-- Reference SQL for category_revenue_growth, over views named after the stored tables.
WITH s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
, b AS (
  SELECT country_id, category_id, quarter, CAST(total_revenue AS DOUBLE) AS revenue, (CASE WHEN regexp_full_match(quarter, '\d{4}Q[1-4]') THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 END) AS qi FROM s)
SELECT b.country_id, b.category_id, b.quarter, b.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN b.revenue / p.revenue - 1 END AS qoq_growth,
       y.revenue AS year_ago_revenue,
       CASE WHEN y.revenue <> 0 THEN b.revenue / y.revenue - 1 END AS yoy_growth
FROM b LEFT JOIN b p ON p.country_id = b.country_id AND p.category_id = b.category_id AND p.qi = b.qi - 1
       LEFT JOIN b y ON y.country_id = b.country_id AND y.category_id = b.category_id AND y.qi = b.qi - 4
