-- Reference SQL for interrupted_runs, over views named after the stored tables.
WITH e AS (
  SELECT *, last_value(CASE WHEN status = 'In Progress' THEN event_id END IGNORE NULLS)
              OVER (PARTITION BY quarter ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM run_events),
l AS (SELECT * FROM e WHERE run_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY quarter, run_id ORDER BY ts DESC, event_id DESC) = 1),
runs AS (SELECT l.run_id AS id, l.quarter, l.status, l.message, st.ts AS started_at,
       CASE WHEN l.event_id = l.run_id THEN NULL ELSE l.ts END AS completed_at
FROM l JOIN run_events st ON st.event_id = l.run_id)
SELECT id, quarter, started_at,
       CAST(row_number() OVER (PARTITION BY quarter ORDER BY started_at DESC, id DESC) - 1 AS BIGINT) AS later_runs
FROM runs QUALIFY completed_at IS NULL
