-- Reference SQL for archive_quarter_coverage, over views named after the stored tables.
WITH a AS (
  SELECT nullif(split_part(archive_key, '/', 2), '') AS feed, nullif(regexp_extract(archive_key, '\d{4}Q\d'), '') AS quarter, modified_at
  FROM archive_catalog WHERE archive_key LIKE '%.zip'),
b AS (SELECT *, (CASE WHEN regexp_full_match(quarter, '\d{4}Q[1-4]') THEN CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 6, 1) AS INTEGER) - 1 END) AS qi FROM a),
rng AS (SELECT min(qi) AS lo, max(qi) AS hi FROM b),
grid AS (SELECT f.feed, g.qi FROM (SELECT DISTINCT feed FROM b) f, rng, generate_series(rng.lo, rng.hi) AS g(qi)),
cnt AS (SELECT feed, qi, count(*) AS archives, max(modified_at) AS last_modified FROM b WHERE qi IS NOT NULL GROUP BY feed, qi)
SELECT grid.feed, (lpad(CAST((grid.qi) // 4 AS VARCHAR), 4, '0') || 'Q' || CAST((grid.qi) % 4 + 1 AS VARCHAR)) AS quarter, coalesce(cnt.archives, 0) AS archives, cnt.last_modified
FROM grid LEFT JOIN cnt ON cnt.feed IS NOT DISTINCT FROM grid.feed AND cnt.qi = grid.qi
