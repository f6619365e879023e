SELECT
    source, batch_date, search_term,
    count(*) AS hit_count,
    count(is_first) AS new_items,
    count(item_id) - new_items AS overlapping_hits,
    hit_count - count(item_id) AS unusable_hits
FROM (SELECT DISTINCT hit_id, source, batch_date, search_term FROM search_hits)
LEFT JOIN (SELECT DISTINCT hit_id, item_id FROM ${parsed_hits}) USING (hit_id)
LEFT JOIN (SELECT hit_id, true AS is_first FROM ${first_hits}) USING (hit_id)
GROUP BY source, batch_date, search_term
