-- Reference SQL for withdraw_archive, over views named after the stored tables.
WITH latest AS (
  SELECT archive_key FROM archive_catalog
  WHERE archive_key IN (SELECT batch_id FROM drug_rankings UNION SELECT batch_id FROM category_sales)
  ORDER BY modified_at DESC, archive_key DESC LIMIT 1),
touched AS (
  SELECT quarter FROM drug_rankings WHERE batch_id = (SELECT archive_key FROM latest)
  UNION SELECT quarter FROM category_sales WHERE batch_id = (SELECT archive_key FROM latest)),
b_r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id 
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
b_s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id 
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
b AS (
  SELECT country_id, quarter, drug_id,
         (1.0::DOUBLE / rank) / sum(1.0::DOUBLE / rank) OVER (PARTITION BY country_id, quarter, category_id)
           * CAST(total_revenue AS DOUBLE) AS estimate
  FROM b_r JOIN b_s USING (country_id, quarter, category_id)
  WHERE quarter IN (SELECT quarter FROM touched)),
a_r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id WHERE t.batch_id <> (SELECT archive_key FROM latest)
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
a_s AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id WHERE t.batch_id <> (SELECT archive_key FROM latest)
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
a AS (
  SELECT country_id, quarter, drug_id,
         (1.0::DOUBLE / rank) / sum(1.0::DOUBLE / rank) OVER (PARTITION BY country_id, quarter, category_id)
           * CAST(total_revenue AS DOUBLE) AS estimate
  FROM a_r JOIN a_s USING (country_id, quarter, category_id)
  WHERE quarter IN (SELECT quarter FROM touched))
SELECT (SELECT archive_key FROM latest) AS archive_key, country_id, quarter, drug_id,
       b.estimate AS estimate_before, a.estimate AS estimate_after
FROM b FULL JOIN a USING (country_id, quarter, drug_id)
