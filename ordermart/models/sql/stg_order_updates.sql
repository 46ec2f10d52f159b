SELECT * FROM cleaned_headers WHERE update_id IS NOT NULL
