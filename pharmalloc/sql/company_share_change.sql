-- Reference SQL for company_share_change, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
d AS (
  SELECT t.* FROM drugs t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
alloc AS (
  SELECT country_id, quarter, category_id, drug_id, rank, total_revenue,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, quarter, category_id) AS share,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, quarter, category_id)
           * CAST(total_revenue AS DOUBLE) AS estimate
  FROM r JOIN s USING (country_id, quarter, category_id))
, per AS (
  SELECT d.company_id, a.country_id, a.quarter, coalesce(sum(a.estimate), 0.0) AS estimated_sales
  FROM alloc a LEFT JOIN d ON d.drug_id = a.drug_id GROUP BY d.company_id, a.country_id, a.quarter),
sh AS (SELECT company_id, country_id, quarter,
              CASE WHEN sum(estimated_sales) OVER (PARTITION BY country_id, quarter) = 0 THEN NULL
                   ELSE estimated_sales / sum(estimated_sales) OVER (PARTITION BY country_id, quarter) END AS country_share,
              (CASE WHEN regexp_full_match(quarter, '\d{4}Q[1-4]') THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 END) AS qi
       FROM per)
SELECT c.company_id, c.country_id, c.quarter, c.country_share, p.country_share AS prev_country_share,
       c.country_share - p.country_share AS share_change
FROM sh c LEFT JOIN sh p ON p.company_id = c.company_id AND p.country_id = c.country_id AND p.qi = c.qi - 1
WHERE c.company_id IS NOT NULL
