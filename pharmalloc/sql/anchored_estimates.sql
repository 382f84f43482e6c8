-- Reference SQL for anchored_estimates, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
o AS (
  SELECT t.* FROM sales_our_company t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id, t.country_id, t.quarter
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
alloc AS (
  SELECT country_id, quarter, category_id, drug_id, rank, total_revenue,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, quarter, category_id) AS share,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, quarter, category_id)
           * CAST(total_revenue AS DOUBLE) AS estimate
  FROM r JOIN s USING (country_id, quarter, category_id)),
sums AS (
  SELECT a.country_id, a.quarter, a.category_id, sum(o.revenue) AS known,
         sum(1.0::DOUBLE / a.rank) FILTER (WHERE o.revenue IS NULL) AS weights
  FROM alloc a LEFT JOIN o USING (country_id, quarter, drug_id)
  GROUP BY a.country_id, a.quarter, a.category_id)
SELECT a.country_id, a.quarter, a.category_id, a.drug_id, a.rank,
       CASE WHEN o.revenue IS NULL THEN 'estimated' ELSE 'actual' END AS source,
       CASE WHEN o.revenue IS NOT NULL THEN CAST(o.revenue AS DOUBLE)
            WHEN known > total_revenue THEN 0.0 / a.rank
            ELSE CAST(total_revenue - coalesce(known, 0) AS DOUBLE) / a.rank / weights END AS estimate,
       a.estimate AS rank_estimate, coalesce(known > total_revenue, false) AS overdrawn
FROM alloc a JOIN sums USING (country_id, quarter, category_id) LEFT JOIN o USING (country_id, quarter, drug_id)
