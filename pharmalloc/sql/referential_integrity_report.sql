-- Reference SQL for referential_integrity_report, over views named after the stored tables.
WITH c_categories AS (
  SELECT t.* FROM categories t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_category_sales AS (
  SELECT t.* FROM category_sales t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.category_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_companies AS (
  SELECT t.* FROM companies t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.company_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_countries AS (
  SELECT t.* FROM countries t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_drug_rankings AS (
  SELECT t.* FROM drug_rankings t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.country_id, t.quarter, t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_drugs AS (
  SELECT t.* FROM drugs t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_regions AS (
  SELECT t.* FROM regions t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.region_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1),
c_sales_our_company AS (
  SELECT t.* FROM sales_our_company t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id, t.country_id, t.quarter
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT 'drug_rankings' AS table_name, 'drug_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.drug_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.drug_id IS NULL THEN t.drug_id END) AS missing_keys
FROM c_drug_rankings t LEFT JOIN c_drugs x ON x.drug_id = t.drug_id WHERE t.drug_id IS NOT NULL
UNION ALL
SELECT 'drug_rankings' AS table_name, 'country_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.country_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.country_id IS NULL THEN t.country_id END) AS missing_keys
FROM c_drug_rankings t LEFT JOIN c_countries x ON x.country_id = t.country_id WHERE t.country_id IS NOT NULL
UNION ALL
SELECT 'drug_rankings' AS table_name, 'category_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.category_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.category_id IS NULL THEN t.category_id END) AS missing_keys
FROM c_drug_rankings t LEFT JOIN c_categories x ON x.category_id = t.category_id WHERE t.category_id IS NOT NULL
UNION ALL
SELECT 'category_sales' AS table_name, 'country_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.country_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.country_id IS NULL THEN t.country_id END) AS missing_keys
FROM c_category_sales t LEFT JOIN c_countries x ON x.country_id = t.country_id WHERE t.country_id IS NOT NULL
UNION ALL
SELECT 'category_sales' AS table_name, 'category_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.category_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.category_id IS NULL THEN t.category_id END) AS missing_keys
FROM c_category_sales t LEFT JOIN c_categories x ON x.category_id = t.category_id WHERE t.category_id IS NOT NULL
UNION ALL
SELECT 'sales_our_company' AS table_name, 'drug_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.drug_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.drug_id IS NULL THEN t.drug_id END) AS missing_keys
FROM c_sales_our_company t LEFT JOIN c_drugs x ON x.drug_id = t.drug_id WHERE t.drug_id IS NOT NULL
UNION ALL
SELECT 'sales_our_company' AS table_name, 'country_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.country_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.country_id IS NULL THEN t.country_id END) AS missing_keys
FROM c_sales_our_company t LEFT JOIN c_countries x ON x.country_id = t.country_id WHERE t.country_id IS NOT NULL
UNION ALL
SELECT 'drugs' AS table_name, 'company_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.company_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.company_id IS NULL THEN t.company_id END) AS missing_keys
FROM c_drugs t LEFT JOIN c_companies x ON x.company_id = t.company_id WHERE t.company_id IS NOT NULL
UNION ALL
SELECT 'drugs' AS table_name, 'category_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.category_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.category_id IS NULL THEN t.category_id END) AS missing_keys
FROM c_drugs t LEFT JOIN c_categories x ON x.category_id = t.category_id WHERE t.category_id IS NOT NULL
UNION ALL
SELECT 'countries' AS table_name, 'region_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE x.region_id IS NULL) AS missing_rows, count(DISTINCT CASE WHEN x.region_id IS NULL THEN t.region_id END) AS missing_keys
FROM c_countries t LEFT JOIN c_regions x ON x.region_id = t.region_id WHERE t.region_id IS NOT NULL
