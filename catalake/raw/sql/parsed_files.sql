-- Every file with its envelope and its list of records; both are null if the file is invalid.
SELECT *, json_extract(envelope, '$.records[*]') AS records
FROM (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS envelope
    FROM landed_files
)
