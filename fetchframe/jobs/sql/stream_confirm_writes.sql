SELECT r.request_id, r.queued_at,
    count(l.sent_at) > 0 AS confirmed,
    min(l.sent_at) AS confirmed_at,
    first(l.attempt ORDER BY l.sent_at, l.attempt) AS attempt
FROM requests r
LEFT JOIN send_log l ON l.request_id = r.request_id AND l.status BETWEEN 200 AND 299
    AND l.sent_at BETWEEN r.queued_at AND r.queued_at + INTERVAL 30 SECOND
WHERE lower(r.method) IN ('post', 'put', 'patch', 'delete')
GROUP BY ALL
