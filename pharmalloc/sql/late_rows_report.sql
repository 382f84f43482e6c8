-- Reference SQL for late_rows_report, over views named after the stored tables.
SELECT 'drug_rankings' AS table_name, batch_id, label, count(*) AS late_rows, list_sort(list(DISTINCT quarter)) AS quarters
FROM (SELECT batch_id, quarter, nullif(regexp_extract(batch_id, '\d{4}Q\d'), '') AS label FROM drug_rankings)
WHERE quarter IS DISTINCT FROM label GROUP BY batch_id, label
UNION ALL
SELECT 'category_sales' AS table_name, batch_id, label, count(*) AS late_rows, list_sort(list(DISTINCT quarter)) AS quarters
FROM (SELECT batch_id, quarter, nullif(regexp_extract(batch_id, '\d{4}Q\d'), '') AS label FROM category_sales)
WHERE quarter IS DISTINCT FROM label GROUP BY batch_id, label
UNION ALL
SELECT 'sales_our_company' AS table_name, batch_id, label, count(*) AS late_rows, list_sort(list(DISTINCT quarter)) AS quarters
FROM (SELECT batch_id, quarter, nullif(regexp_extract(batch_id, '\d{4}Q\d'), '') AS label FROM sales_our_company)
WHERE quarter IS DISTINCT FROM label GROUP BY batch_id, label
