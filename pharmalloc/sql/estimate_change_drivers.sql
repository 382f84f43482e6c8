-- Reference SQL for estimate_change_drivers, over views named after the stored tables.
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
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, quarter, category_id) AS share,
         (CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END)
           / sum(CASE WHEN rank IS NULL THEN NULL ELSE 1.0::DOUBLE / rank END) OVER (PARTITION BY country_id, quarter, category_id)
           * CAST(total_revenue AS DOUBLE) AS estimate
  FROM r JOIN s USING (country_id, quarter, category_id)),
market AS (SELECT country_id, quarter, category_id, sum(1.0::DOUBLE / rank) AS weights FROM alloc GROUP BY ALL),
q AS (
  SELECT alloc.*, weights, 1.0::DOUBLE / rank AS weight, CAST(total_revenue AS DOUBLE) AS revenue,
         CAST(left(quarter, 4) AS INTEGER) * 4 + CAST(right(quarter, 1) AS INTEGER) AS at
  FROM alloc JOIN market USING (country_id, quarter, category_id)
  WHERE regexp_full_match(quarter, '[0-9]{4}Q[1-4]') AND estimate IS NOT NULL),
pairs AS (
  SELECT b.*, a.estimate AS prev_estimate, a.share AS old_share, a.revenue AS old_revenue,
         b.weight / (a.weights - a.weight + b.weight) AS moved
  FROM q a JOIN q b ON a.country_id = b.country_id AND a.category_id = b.category_id AND a.drug_id = b.drug_id AND a.at + 1 = b.at)
SELECT country_id, category_id, drug_id, quarter, prev_estimate, estimate,
       old_share * (revenue - old_revenue) AS market_effect, (moved - old_share) * revenue AS rank_effect,
       (share - moved) * revenue AS rivals_effect
FROM pairs
