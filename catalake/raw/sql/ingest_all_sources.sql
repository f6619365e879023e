WITH expected AS (
    SELECT batch_date, unnest(['repos', 'models', 'papers']) AS source
    FROM (SELECT DISTINCT batch_date FROM search_hits)
), fetched AS (
    SELECT batch_date, source, count(DISTINCT hit_id) AS hits FROM search_hits GROUP BY ALL
), landed AS (
    SELECT batch_date, source, count(*) AS records FROM ${first_hits} GROUP BY ALL
)
SELECT
    batch_date, source,
    coalesce(hits, 0) AS hit_count,
    coalesce(records, 0) AS record_count,
    if(records > 0, 'success', 'failed') AS status,
    count(records) OVER (PARTITION BY batch_date) = 3 AS day_passed
FROM expected LEFT JOIN fetched USING (batch_date, source) LEFT JOIN landed USING (batch_date, source)
