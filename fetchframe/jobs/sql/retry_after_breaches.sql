WITH exchanges AS (
    SELECT DISTINCT ON (response_id) *,
        regexp_extract(url, '(?s)^.*?://[^/]*') AS origin
    FROM raw_responses
    WHERE contains(url, '://') AND caller IS NOT NULL
), notices AS (
    SELECT *,
        [h.value FOR h IN raw_headers IF lower(h.name) = 'retry-after' AND h.value IS NOT NULL][-1]
            AS pause,
        try_cast(regexp_extract(pause, '^[\s\v]*([0-9]{1,9})[\s\v]*$', 1) AS INT) AS wait_seconds
    FROM exchanges
    WHERE status IN (429, 503)
)
SELECT n.response_id, n.caller, n.origin, n.wait_seconds,
    count(e.response_id) AS n_breaches,
    min(e.fetched_at) AS first_breach_at
FROM notices n
LEFT JOIN exchanges e ON e.caller = n.caller AND e.origin = n.origin
    AND e.fetched_at > n.fetched_at AND e.fetched_at < n.fetched_at + to_seconds(n.wait_seconds)
WHERE n.wait_seconds IS NOT NULL
GROUP BY ALL
