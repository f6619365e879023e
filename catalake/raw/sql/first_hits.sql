-- Each item's first usable hit of a day.
SELECT * FROM ${parsed_hits}
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, batch_date, item_id ORDER BY hit_id) = 1
