SELECT * EXCLUDE (update_id, exported_at) FROM cleaned_headers WHERE update_id IS NULL
