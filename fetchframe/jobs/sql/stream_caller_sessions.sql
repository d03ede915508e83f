WITH exchanges AS (
    SELECT DISTINCT ON (response_id) *,
        regexp_extract(url, '(?s)^.*?://[^/]*') AS origin,
        status IS NULL OR status = 429 OR status >= 500 AS failed
    FROM raw_responses
    WHERE contains(url, '://') AND caller IS NOT NULL
), marked AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY caller, origin ORDER BY fetched_at)
            + INTERVAL 30 MINUTE AS after_gap
    FROM exchanges
), visits AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY caller, origin ORDER BY fetched_at) AS visit
    FROM marked
)
SELECT caller, origin,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at,
    count(*) AS n_exchanges,
    count(*) FILTER (failed) AS n_failures,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS wire_bytes
FROM visits
GROUP BY caller, origin, visit
