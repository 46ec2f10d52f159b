SELECT * EXCLUDE (customer_zip_code_prefix) REPLACE (total_item_cost::DECIMAL(19, 2) AS total_item_cost) FROM line_facts
