WITH exchanges AS (
    SELECT DISTINCT ON (response_id) *,
        regexp_extract(url, '(?s)^.*?://[^/]*') AS origin,
        status IS NULL OR status = 429 OR status >= 500 AS failed
    FROM raw_responses
    WHERE contains(url, '://')
), runs AS (
    SELECT *,
        count(*) FILTER (NOT failed) OVER in_time AS run,
        lead(fetched_at) OVER in_time AS next_at
    FROM exchanges
    WINDOW in_time AS (PARTITION BY origin ORDER BY fetched_at, response_id)
)
SELECT origin,
    first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at,
    count(*) AS n_failures,
    count(DISTINCT url) AS n_urls,
    last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM runs
WHERE failed
GROUP BY origin, run
HAVING count(*) >= 3
