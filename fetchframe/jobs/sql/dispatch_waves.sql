WITH encoded AS (
    SELECT DISTINCT ON (request_id) *,
        [url_encode(p.name) || '=' || url_encode(p.value)
            FOR p IN coalesce(params, []) IF p.name IS NOT NULL AND p.value IS NOT NULL] AS pairs
    FROM requests
), addressed AS (
    SELECT *,
        url || CASE WHEN len(pairs) = 0 THEN '' WHEN contains(url, '?') THEN '&' ELSE '?' END
            || coalesce(array_to_string(pairs, '&'), '') AS full_url
    FROM encoded
), numbered AS (
    SELECT request_id,
        regexp_extract(full_url, '(?s)^.*?://[^/]*') AS origin,
        row_number() OVER (PARTITION BY origin ORDER BY queued_at, request_id) - 1 AS position
    FROM addressed
    WHERE contains(url, '://')
)
SELECT request_id, origin, position // 32 + 1 AS wave, (position % 32 + 1)::INT AS slot
FROM numbered
