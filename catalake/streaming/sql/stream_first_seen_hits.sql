SELECT source, batch_date, item_id, hit_id, search_term, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM ${first_hits}
