SELECT * EXCLUDE (record_id) FROM ${landed_models}
