SELECT * EXCLUDE (record_id) FROM ${winning_models}
