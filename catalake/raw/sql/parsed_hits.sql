-- The hits whose payload is a valid JSON object, with the id of their item.
SELECT
    *,
    CASE source
        WHEN 'repos' THEN CASE WHEN json_type(item, 'id') IN ('BIGINT', 'UBIGINT') THEN item ->> 'id' END
        WHEN 'models' THEN coalesce(nullif(item ->> 'modelId', ''), item ->> 'id', '')
        WHEN 'papers' THEN item ->> 'entry_id'
    END AS item_id
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS item FROM search_hits)
WHERE json_type(item) = 'OBJECT'
