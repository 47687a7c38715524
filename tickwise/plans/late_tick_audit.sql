-- late_tick_audit: reference result in DuckDB over the landed tables, registered as views by name.
WITH msgs AS (
    SELECT topic, "partition", "offset", timestamp FROM asset_messages
    UNION ALL
    SELECT topic, "partition", "offset", timestamp FROM exchange_messages
), seen AS (
    SELECT *, max(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM msgs
)
, late AS (
    SELECT topic, "partition", "offset", timestamp,
           (epoch_us(seen) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds
    FROM seen
)
SELECT topic, "partition", "offset", timestamp, lateness_seconds, lateness_seconds > 60 AS beyond_watermark
FROM late
WHERE lateness_seconds > 0
