-- Reference SQL for column_profile, over views named after the stored tables.
SELECT 'regions' AS table_name, 'region_id' AS column_name, count(*) AS rows, count(*) - count(region_id) AS nulls, count(DISTINCT region_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM regions
UNION ALL
SELECT 'regions' AS table_name, 'region_name' AS column_name, count(*) AS rows, count(*) - count(region_name) AS nulls, count(DISTINCT region_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(region_name, '\s*')) AS blank_text FROM regions
UNION ALL
SELECT 'regions' AS table_name, 'is_active' AS column_name, count(*) AS rows, count(*) - count(is_active) AS nulls, count(DISTINCT is_active) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM regions
UNION ALL
SELECT 'regions' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM regions
UNION ALL
SELECT 'regions' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM regions
UNION ALL
SELECT 'countries' AS table_name, 'country_id' AS column_name, count(*) AS rows, count(*) - count(country_id) AS nulls, count(DISTINCT country_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'country_name' AS column_name, count(*) AS rows, count(*) - count(country_name) AS nulls, count(DISTINCT country_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(country_name, '\s*')) AS blank_text FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'region_id' AS column_name, count(*) AS rows, count(*) - count(region_id) AS nulls, count(DISTINCT region_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'is_active' AS column_name, count(*) AS rows, count(*) - count(is_active) AS nulls, count(DISTINCT is_active) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM countries
UNION ALL
SELECT 'countries' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM countries
UNION ALL
SELECT 'companies' AS table_name, 'company_id' AS column_name, count(*) AS rows, count(*) - count(company_id) AS nulls, count(DISTINCT company_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'company_name' AS column_name, count(*) AS rows, count(*) - count(company_name) AS nulls, count(DISTINCT company_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(company_name, '\s*')) AS blank_text FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'is_active' AS column_name, count(*) AS rows, count(*) - count(is_active) AS nulls, count(DISTINCT is_active) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM companies
UNION ALL
SELECT 'companies' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM companies
UNION ALL
SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) AS rows, count(*) - count(category_id) AS nulls, count(DISTINCT category_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, count(*) AS rows, count(*) - count(category_name) AS nulls, count(DISTINCT category_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(category_name, '\s*')) AS blank_text FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'is_active' AS column_name, count(*) AS rows, count(*) - count(is_active) AS nulls, count(DISTINCT is_active) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM categories
UNION ALL
SELECT 'drugs' AS table_name, 'drug_id' AS column_name, count(*) AS rows, count(*) - count(drug_id) AS nulls, count(DISTINCT drug_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'drug_name' AS column_name, count(*) AS rows, count(*) - count(drug_name) AS nulls, count(DISTINCT drug_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(drug_name, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'category_id' AS column_name, count(*) AS rows, count(*) - count(category_id) AS nulls, count(DISTINCT category_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'company_id' AS column_name, count(*) AS rows, count(*) - count(company_id) AS nulls, count(DISTINCT company_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'active_ingredient' AS column_name, count(*) AS rows, count(*) - count(active_ingredient) AS nulls, count(DISTINCT active_ingredient) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(active_ingredient, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'dosage_form' AS column_name, count(*) AS rows, count(*) - count(dosage_form) AS nulls, count(DISTINCT dosage_form) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(dosage_form, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'strength' AS column_name, count(*) AS rows, count(*) - count(strength) AS nulls, count(DISTINCT strength) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(strength, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'approval_status' AS column_name, count(*) AS rows, count(*) - count(approval_status) AS nulls, count(DISTINCT approval_status) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(approval_status, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'market_launch_year' AS column_name, count(*) AS rows, count(*) - count(market_launch_year) AS nulls, count(DISTINCT market_launch_year) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'side_effects' AS column_name, count(*) AS rows, count(*) - count(side_effects) AS nulls, count(DISTINCT side_effects) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(side_effects, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'prescription_required' AS column_name, count(*) AS rows, count(*) - count(prescription_required) AS nulls, count(DISTINCT prescription_required) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'is_active' AS column_name, count(*) AS rows, count(*) - count(is_active) AS nulls, count(DISTINCT is_active) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM drugs
UNION ALL
SELECT 'drugs' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drugs
UNION ALL
SELECT 'drug_rankings' AS table_name, 'country_id' AS column_name, count(*) AS rows, count(*) - count(country_id) AS nulls, count(DISTINCT country_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'drug_rankings' AS table_name, 'quarter' AS column_name, count(*) AS rows, count(*) - count(quarter) AS nulls, count(DISTINCT quarter) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(quarter, '\s*')) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'drug_rankings' AS table_name, 'category_id' AS column_name, count(*) AS rows, count(*) - count(category_id) AS nulls, count(DISTINCT category_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'drug_rankings' AS table_name, 'drug_id' AS column_name, count(*) AS rows, count(*) - count(drug_id) AS nulls, count(DISTINCT drug_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'drug_rankings' AS table_name, 'rank' AS column_name, count(*) AS rows, count(*) - count(rank) AS nulls, count(DISTINCT rank) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'drug_rankings' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'drug_rankings' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM drug_rankings
UNION ALL
SELECT 'category_sales' AS table_name, 'country_id' AS column_name, count(*) AS rows, count(*) - count(country_id) AS nulls, count(DISTINCT country_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM category_sales
UNION ALL
SELECT 'category_sales' AS table_name, 'quarter' AS column_name, count(*) AS rows, count(*) - count(quarter) AS nulls, count(DISTINCT quarter) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(quarter, '\s*')) AS blank_text FROM category_sales
UNION ALL
SELECT 'category_sales' AS table_name, 'category_id' AS column_name, count(*) AS rows, count(*) - count(category_id) AS nulls, count(DISTINCT category_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM category_sales
UNION ALL
SELECT 'category_sales' AS table_name, 'total_units_sold' AS column_name, count(*) AS rows, count(*) - count(total_units_sold) AS nulls, count(DISTINCT total_units_sold) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM category_sales
UNION ALL
SELECT 'category_sales' AS table_name, 'total_revenue' AS column_name, count(*) AS rows, count(*) - count(total_revenue) AS nulls, count(DISTINCT total_revenue) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM category_sales
UNION ALL
SELECT 'category_sales' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM category_sales
UNION ALL
SELECT 'category_sales' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM category_sales
UNION ALL
SELECT 'sales_our_company' AS table_name, 'drug_id' AS column_name, count(*) AS rows, count(*) - count(drug_id) AS nulls, count(DISTINCT drug_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM sales_our_company
UNION ALL
SELECT 'sales_our_company' AS table_name, 'country_id' AS column_name, count(*) AS rows, count(*) - count(country_id) AS nulls, count(DISTINCT country_id) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM sales_our_company
UNION ALL
SELECT 'sales_our_company' AS table_name, 'quarter' AS column_name, count(*) AS rows, count(*) - count(quarter) AS nulls, count(DISTINCT quarter) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(quarter, '\s*')) AS blank_text FROM sales_our_company
UNION ALL
SELECT 'sales_our_company' AS table_name, 'units_sold' AS column_name, count(*) AS rows, count(*) - count(units_sold) AS nulls, count(DISTINCT units_sold) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM sales_our_company
UNION ALL
SELECT 'sales_our_company' AS table_name, 'revenue' AS column_name, count(*) AS rows, count(*) - count(revenue) AS nulls, count(DISTINCT revenue) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM sales_our_company
UNION ALL
SELECT 'sales_our_company' AS table_name, 'batch_id' AS column_name, count(*) AS rows, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(batch_id, '\s*')) AS blank_text FROM sales_our_company
UNION ALL
SELECT 'sales_our_company' AS table_name, 'row_no' AS column_name, count(*) AS rows, count(*) - count(row_no) AS nulls, count(DISTINCT row_no) AS distinct_values, CAST(NULL AS BIGINT) AS blank_text FROM sales_our_company
