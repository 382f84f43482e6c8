-- Reference SQL for duplicate_keys_report, over views named after the stored tables.
SELECT 'regions' AS table_name, (SELECT count(*) FROM regions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT region_id FROM regions)) AS keys,
       (SELECT count(*) FROM (SELECT region_id FROM regions GROUP BY region_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM regions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM regions)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT region_id FROM (SELECT DISTINCT region_id, region_name, is_active FROM regions) GROUP BY region_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'countries' AS table_name, (SELECT count(*) FROM countries) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT country_id FROM countries)) AS keys,
       (SELECT count(*) FROM (SELECT country_id FROM countries GROUP BY country_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM countries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM countries)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT country_id FROM (SELECT DISTINCT country_id, country_name, region_id, is_active FROM countries) GROUP BY country_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT category_id FROM categories)) AS keys,
       (SELECT count(*) FROM (SELECT category_id FROM categories GROUP BY category_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT category_id FROM (SELECT DISTINCT category_id, category_name, is_active FROM categories) GROUP BY category_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT company_id FROM companies)) AS keys,
       (SELECT count(*) FROM (SELECT company_id FROM companies GROUP BY company_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM companies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM companies)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT company_id FROM (SELECT DISTINCT company_id, company_name, is_active FROM companies) GROUP BY company_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'drugs' AS table_name, (SELECT count(*) FROM drugs) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT drug_id FROM drugs)) AS keys,
       (SELECT count(*) FROM (SELECT drug_id FROM drugs GROUP BY drug_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM drugs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drugs)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT drug_id FROM (SELECT DISTINCT drug_id, drug_name, category_id, company_id, active_ingredient, dosage_form, strength, approval_status, market_launch_year, side_effects, prescription_required, is_active FROM drugs) GROUP BY drug_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'drug_rankings' AS table_name, (SELECT count(*) FROM drug_rankings) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT country_id, quarter, drug_id FROM drug_rankings)) AS keys,
       (SELECT count(*) FROM (SELECT country_id, quarter, drug_id FROM drug_rankings GROUP BY country_id, quarter, drug_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM drug_rankings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drug_rankings)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT country_id, quarter, drug_id FROM (SELECT DISTINCT country_id, quarter, drug_id, category_id, rank FROM drug_rankings) GROUP BY country_id, quarter, drug_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'category_sales' AS table_name, (SELECT count(*) FROM category_sales) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT country_id, quarter, category_id FROM category_sales)) AS keys,
       (SELECT count(*) FROM (SELECT country_id, quarter, category_id FROM category_sales GROUP BY country_id, quarter, category_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM category_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_sales)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT country_id, quarter, category_id FROM (SELECT DISTINCT country_id, quarter, category_id, total_units_sold, total_revenue FROM category_sales) GROUP BY country_id, quarter, category_id HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'sales_our_company' AS table_name, (SELECT count(*) FROM sales_our_company) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT drug_id, country_id, quarter FROM sales_our_company)) AS keys,
       (SELECT count(*) FROM (SELECT drug_id, country_id, quarter FROM sales_our_company GROUP BY drug_id, country_id, quarter HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM sales_our_company) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_our_company)) AS exact_repeats,
       (SELECT count(*) FROM (SELECT drug_id, country_id, quarter FROM (SELECT DISTINCT drug_id, country_id, quarter, units_sold, revenue FROM sales_our_company) GROUP BY drug_id, country_id, quarter HAVING count(*) > 1)) AS conflicting_keys
