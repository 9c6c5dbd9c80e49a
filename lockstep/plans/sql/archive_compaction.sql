SELECT DISTINCT * FROM stage_customer_deleted_rows
