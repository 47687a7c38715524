-- topic_partition_audit: reference result in DuckDB over the landed tables, registered as views by name.
WITH msgs AS (
    SELECT topic, "partition", "offset", timestamp FROM asset_messages
    UNION ALL
    SELECT topic, "partition", "offset", timestamp FROM exchange_messages
), seen AS (
    SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM msgs
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) FILTER (WHERE timestamp < seen) AS out_of_order
FROM seen
GROUP BY topic, "partition"
