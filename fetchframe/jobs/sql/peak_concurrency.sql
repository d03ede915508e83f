WITH exchanges AS (
    SELECT DISTINCT ON (response_id) *,
        regexp_extract(url, '(?s)^.*?://[^/]*') AS origin
    FROM raw_responses
    WHERE contains(url, '://') AND elapsed_ms > 0
), loads AS (
    SELECT e.response_id, e.origin, e.fetched_at, count(*) AS in_flight
    FROM exchanges e
    JOIN exchanges o ON o.origin = e.origin AND o.fetched_at <= e.fetched_at
        AND e.fetched_at < o.fetched_at + to_milliseconds(o.elapsed_ms)
    GROUP BY ALL
)
SELECT origin,
    count(*) AS n_exchanges,
    max(in_flight) AS peak,
    first(fetched_at ORDER BY in_flight DESC, fetched_at) AS peak_at,
    count(*) FILTER (in_flight > 32) AS n_over_limit
FROM loads
GROUP BY origin
