-- Reference SQL for market_entries_exits, over views named after the stored tables.
WITH r AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
, rr AS (
  SELECT country_id, category_id, quarter, drug_id, rank, (CASE WHEN regexp_full_match(quarter, '\d{4}Q[1-4]') THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 END) AS qi FROM r WHERE category_id IS NOT NULL),
r2 AS (SELECT * FROM rr WHERE qi IS NOT NULL),
m AS (SELECT DISTINCT country_id, category_id, qi FROM r2),
pairs AS (SELECT a.country_id, a.category_id, a.qi FROM m a JOIN m b
          ON a.country_id = b.country_id AND a.category_id = b.category_id AND b.qi = a.qi - 1)
SELECT q.country_id, q.category_id, q.quarter, q.drug_id, 'entry' AS event, q.rank
FROM r2 q JOIN pairs USING (country_id, category_id, qi)
WHERE NOT EXISTS (SELECT 1 FROM r2 p WHERE p.country_id = q.country_id AND p.category_id = q.category_id
                  AND p.qi = q.qi - 1 AND p.drug_id = q.drug_id)
UNION ALL
SELECT p.country_id, p.category_id, (lpad(CAST((p.qi + 1) // 4 AS VARCHAR), 4, '0') || 'Q' || CAST((p.qi + 1) % 4 + 1 AS VARCHAR)), p.drug_id, 'exit', p.rank
FROM r2 p JOIN pairs b ON b.country_id = p.country_id AND b.category_id = p.category_id AND b.qi = p.qi + 1
WHERE NOT EXISTS (SELECT 1 FROM r2 q WHERE q.country_id = p.country_id AND q.category_id = p.category_id
                  AND q.qi = p.qi + 1 AND q.drug_id = p.drug_id)
