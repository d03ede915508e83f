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
), matched AS (
    SELECT request_id, rule_name, credential_name,
        regexp_replace(coalesce(nullif(proxy, ''), 'egress.relay.test:8888'), '^http://', '') AS via
    FROM addressed LEFT JOIN proxy_rules ON starts_with(full_url, url_prefix)
    WHERE contains(url, '://')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY -length(url_prefix), rule_name) = 1
)
SELECT request_id, rule_name,
    split_part(via, ':', 1) AS proxy_host,
    if(contains(via, ':'), try_cast(regexp_extract(via, '^[^:]*:([0-9]{1,5})$', 1) AS INT), 80)
        AS proxy_port,
    nullif(credential_name, '') AS credential_name
FROM matched
