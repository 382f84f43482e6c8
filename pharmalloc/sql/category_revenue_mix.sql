-- Reference SQL for category_revenue_mix, over views named after the stored tables.
WITH s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
, t AS (SELECT country_id, quarter, coalesce(sum(total_revenue), 0) AS tot FROM s GROUP BY 1, 2)
SELECT s.country_id, s.quarter, s.category_id, CAST(s.total_revenue AS DOUBLE) AS revenue, CAST(t.tot AS DOUBLE) AS country_revenue,
       CASE WHEN t.tot <> 0 THEN CAST(s.total_revenue AS DOUBLE) / CAST(t.tot AS DOUBLE) END AS revenue_share
FROM s JOIN t USING (country_id, quarter)
