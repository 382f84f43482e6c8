-- Reference SQL for upsert_countries, over views named after the stored tables.
WITH t0 AS (
  SELECT t.* FROM countries t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT country_id, country_name, region_id, is_active, batch_id, row_no FROM t0
