-- Reference SQL for upsert_drugs, over views named after the stored tables.
WITH t0 AS (
  SELECT t.* FROM drugs t LEFT JOIN archive_catalog c ON c.archive_key = t.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.drug_id
                            ORDER BY c.modified_at DESC NULLS LAST, t.batch_id DESC, t.row_no DESC) = 1)
SELECT drug_id, drug_name, category_id, company_id, active_ingredient, dosage_form, strength, approval_status, market_launch_year, side_effects, prescription_required, is_active, batch_id, row_no FROM t0
