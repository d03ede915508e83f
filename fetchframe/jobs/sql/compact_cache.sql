SELECT entry_id, method, url, fetched_at, status,
    (epoch_us(max(fetched_at) OVER ()) - epoch_us(fetched_at)) // 1000 AS age_ms,
    count(*) OVER request - 1 AS n_replaced
FROM (
    SELECT *, coalesce([e FOR e IN map_entries(headers) IF e.value IS NOT NULL], []) AS entries
    FROM response_cache
)
WINDOW request AS (PARTITION BY method, url, list_sort(entries))
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, entry_id DESC) = 1 AND age_ms <= 1000
