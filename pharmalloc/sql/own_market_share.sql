-- Reference SQL for own_market_share, over views named after the stored tables.
WITH o AS (
  SELECT t.* FROM sales_our_company t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id, t.country_id, t.quarter
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
, ow AS (SELECT country_id, quarter, coalesce(sum(revenue), 0) AS own FROM o GROUP BY 1, 2),
mk AS (SELECT country_id, quarter, coalesce(sum(total_revenue), 0) AS mkt FROM s GROUP BY 1, 2)
SELECT coalesce(ow.country_id, mk.country_id) AS country_id, coalesce(ow.quarter, mk.quarter) AS quarter,
       CAST(coalesce(ow.own, 0) AS DOUBLE) AS own_revenue, CAST(coalesce(mk.mkt, 0) AS DOUBLE) AS market_revenue,
       CASE WHEN coalesce(mk.mkt, 0) = 0 THEN NULL ELSE CAST(coalesce(ow.own, 0) AS DOUBLE) / CAST(mk.mkt AS DOUBLE) END AS share
FROM ow FULL OUTER JOIN mk ON ow.country_id = mk.country_id AND ow.quarter = mk.quarter
