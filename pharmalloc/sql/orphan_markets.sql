-- Reference SQL for orphan_markets, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
, rm AS (SELECT country_id, quarter, category_id, count(*) AS n FROM r WHERE category_id IS NOT NULL
             GROUP BY country_id, quarter, category_id)
SELECT coalesce(rm.country_id, s.country_id) AS country_id, coalesce(rm.quarter, s.quarter) AS quarter,
       coalesce(rm.category_id, s.category_id) AS category_id,
       CASE WHEN s.country_id IS NULL THEN 'rankings_only' ELSE 'sales_only' END AS side,
       coalesce(rm.n, 0) AS ranked_drugs, CAST(s.total_revenue AS DOUBLE) AS total_revenue
FROM rm FULL OUTER JOIN s ON rm.country_id = s.country_id AND rm.quarter = s.quarter AND rm.category_id = s.category_id
WHERE rm.country_id IS NULL OR s.country_id IS NULL
