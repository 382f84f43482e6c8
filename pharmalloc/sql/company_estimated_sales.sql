-- Reference SQL for company_estimated_sales, over views named after the stored tables.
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
co AS (
  SELECT t.* FROM companies t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.company_id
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
  SELECT d.company_id, a.country_id, a.quarter, coalesce(sum(a.estimate), 0.0) AS estimated_sales, count(*) AS ranked_drugs
  FROM alloc a LEFT JOIN d ON d.drug_id = a.drug_id GROUP BY d.company_id, a.country_id, a.quarter)
SELECT per.company_id, co.company_name, per.country_id, per.quarter, per.estimated_sales, per.ranked_drugs,
       CASE WHEN sum(per.estimated_sales) OVER (PARTITION BY per.country_id, per.quarter) = 0 THEN NULL
            ELSE per.estimated_sales / sum(per.estimated_sales) OVER (PARTITION BY per.country_id, per.quarter) END AS country_share
FROM per LEFT JOIN co ON co.company_id = per.company_id
