-- repeated_payloads: reference result in DuckDB over the landed tables, registered as views by name.
WITH msgs AS (
    SELECT topic, "partition", timestamp, value FROM asset_messages
    UNION ALL
    SELECT topic, "partition", timestamp, value FROM exchange_messages
)
SELECT topic, value, count(*) AS copies, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT "partition") AS partitions
FROM msgs
WHERE octet_length(value) > 0
GROUP BY topic, value
HAVING count(*) >= 2
