WITH exchanges AS (
    SELECT DISTINCT ON (response_id) *,
        regexp_extract(url, '(?s)^.*?://[^/]*') AS origin,
        status IS NULL OR status = 429 OR status >= 500 AS failed
    FROM raw_responses
    WHERE contains(url, '://')
), windows AS (
    SELECT origin, failed,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM exchanges
)
SELECT origin, window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_exchanges,
    count(*) FILTER (failed) AS n_failures,
    n_failures / n_exchanges AS failure_share
FROM windows
GROUP BY origin, window_start
HAVING n_failures >= 3 AND failure_share >= 0.5
