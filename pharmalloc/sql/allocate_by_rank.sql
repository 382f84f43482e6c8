-- Reference SQL for allocate_by_rank, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
alloc AS (
  SELECT country_id, quarter, category_id, drug_id, rank, total_revenue,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, category_id) AS share,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, category_id)
           * CAST(total_revenue AS DOUBLE) AS estimate
  FROM r JOIN s USING (country_id, quarter, category_id))
SELECT country_id, quarter, category_id, drug_id, rank, share, estimate FROM alloc
