-- Reference SQL for archive_labels, over views named after the stored tables.
SELECT archive_key, modified_at, nullif(regexp_extract(archive_key, '\d{4}Q\d'), '') AS quarter,
       replace(archive_key, '.zip', '') AS folder,
       [replace(archive_key, '.zip', '') || '/' || m FOR m IN ['regions.csv', 'countries.csv', 'categories.csv',
        'companies.csv', 'drugs.csv', 'category_sales.csv', 'drug_rankings.csv', 'sales_our_company.csv']] AS members
FROM archive_catalog WHERE archive_key LIKE '%.zip'
