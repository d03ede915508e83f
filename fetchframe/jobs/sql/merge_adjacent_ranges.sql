WITH spans AS (
    SELECT DISTINCT record_id, url, byte_offset, byte_offset::HUGEINT + byte_length AS stop
    FROM range_index
    WHERE contains(url, '://') AND byte_offset >= 0 AND byte_length >= 1
        AND stop <= 9223372036854775807
), marked AS (
    SELECT *, byte_offset > max(stop) OVER (
        PARTITION BY url ORDER BY byte_offset, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM spans
), runs AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY byte_offset) AS run
    FROM marked
)
SELECT url,
    min(byte_offset) AS first_byte,
    (max(stop) - 1)::BIGINT AS last_byte,
    'bytes=' || first_byte || '-' || last_byte AS range_value,
    count(*) AS n_records
FROM runs
GROUP BY url, run
