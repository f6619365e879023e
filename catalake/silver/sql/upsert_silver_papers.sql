SELECT paper_id, record_id, batch_date, title, primary_category, updated_ts, author_count, is_high_quality
FROM ${winning_papers}
