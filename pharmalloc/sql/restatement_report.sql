-- Reference SQL for restatement_report, over views named after the stored tables.
WITH t AS (
  SELECT s.*, c.modified_at FROM category_sales s LEFT JOIN archive_catalog c ON c.archive_key = s.batch_id),
f AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY country_id, quarter, category_id
                                                ORDER BY modified_at ASC NULLS FIRST, batch_id, row_no) = 1),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY country_id, quarter, category_id
                                                ORDER BY modified_at DESC NULLS LAST, batch_id DESC, row_no DESC) = 1)
SELECT f.country_id, f.quarter, f.category_id, f.batch_id AS first_batch, CAST(f.total_revenue AS DOUBLE) AS first_revenue,
       l.batch_id AS current_batch, CAST(l.total_revenue AS DOUBLE) AS current_revenue,
       CAST(l.total_revenue - f.total_revenue AS DOUBLE) AS change
FROM f JOIN l USING (country_id, quarter, category_id)
WHERE f.total_revenue IS DISTINCT FROM l.total_revenue
