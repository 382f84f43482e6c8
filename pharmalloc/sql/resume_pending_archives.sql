-- Reference SQL for resume_pending_archives, over views named after the stored tables.
WITH a AS (SELECT archive_key, modified_at FROM archive_catalog
           WHERE archive_key LIKE '%.zip' AND regexp_matches(archive_key, '\d{4}Q\d')),
e AS (SELECT archive_key, status AS last_status, count(*) OVER (PARTITION BY archive_key) AS events FROM run_events
      WHERE archive_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY archive_key ORDER BY ts DESC, event_id DESC) = 1)
SELECT a.archive_key, a.modified_at, e.last_status, coalesce(e.events, 0) AS events
FROM a LEFT JOIN e USING (archive_key)
WHERE e.last_status IS NULL OR e.last_status <> 'Success'
