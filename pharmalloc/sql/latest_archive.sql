-- Reference SQL for latest_archive, over views named after the stored tables.
SELECT archive_key, nullif(regexp_extract(archive_key, '\d{4}Q\d'), '') AS quarter, modified_at
FROM archive_catalog WHERE archive_key LIKE '%.zip'
ORDER BY modified_at DESC, archive_key LIMIT 1
