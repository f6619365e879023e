SELECT * FROM ${cross_disciplinary} ORDER BY combo_rank, category_combo LIMIT 15
