SELECT * EXCLUDE (file_id) FROM $transformed_files
