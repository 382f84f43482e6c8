-- Reference SQL for estimate_variability, over views named after the stored tables.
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
  FROM r JOIN s USING (country_id, quarter, category_id))
, cmp AS (SELECT o.drug_id, o.country_id, o.quarter, a.rank, CAST(o.revenue AS DOUBLE) AS actual, a.estimate,
       CASE WHEN a.estimate IS NULL OR o.revenue IS NULL OR o.revenue = 0 THEN NULL ELSE a.estimate / CAST(o.revenue AS DOUBLE) END AS ratio,
       CASE WHEN a.estimate IS NULL OR o.revenue IS NULL OR o.revenue = 0 THEN NULL
            ELSE abs(a.estimate - CAST(o.revenue AS DOUBLE)) / CAST(o.revenue AS DOUBLE) END AS abs_pct_error
FROM o LEFT JOIN alloc a ON a.drug_id = o.drug_id AND a.country_id = o.country_id AND a.quarter = o.quarter)
SELECT count(*) AS rows, avg(ln(actual / estimate)) AS bias, stddev_samp(ln(actual / estimate)) AS sigma,
       avg(CASE WHEN actual >= 0.835515 * estimate AND actual <= 1.164485 * estimate THEN 1.0 ELSE 0.0 END) AS coverage
FROM cmp WHERE actual > 0 AND estimate > 0
