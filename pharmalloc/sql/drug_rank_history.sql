-- Reference SQL for drug_rank_history, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT country_id, drug_id, quarter, rank,
       lag(quarter) OVER (PARTITION BY country_id, drug_id ORDER BY quarter) AS prev_quarter,
       lag(rank) OVER (PARTITION BY country_id, drug_id ORDER BY quarter) AS prev_rank,
       CAST(lag(rank) OVER (PARTITION BY country_id, drug_id ORDER BY quarter) - rank AS INTEGER) AS rank_change
FROM r
