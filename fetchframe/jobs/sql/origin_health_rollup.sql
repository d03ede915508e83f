WITH exchanges AS (
    SELECT DISTINCT ON (response_id) *,
        nullif(regexp_extract(url, '(?s)^.*?://[^/]*'), '') AS origin,
        fetched_at::DATE AS fetch_day
    FROM raw_responses
)
SELECT CASE grouping(origin, fetch_day) WHEN 0 THEN 'day' WHEN 1 THEN 'origin' ELSE 'total' END
        AS level,
    origin, fetch_day,
    count(*) AS n_exchanges,
    count(DISTINCT url) AS n_urls,
    count(*) FILTER (status IS NULL) AS n_unanswered,
    count(*) FILTER (status BETWEEN 200 AND 299) AS n_2xx,
    count(*) FILTER (status BETWEEN 300 AND 399) AS n_3xx,
    count(*) FILTER (status BETWEEN 400 AND 499) AS n_4xx,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_5xx,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS wire_bytes,
    sum(elapsed_ms) / count(elapsed_ms) AS mean_elapsed_ms
FROM exchanges
GROUP BY ROLLUP (origin, fetch_day)
