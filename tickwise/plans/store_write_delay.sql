-- store_write_delay: reference result in DuckDB over the landed tables, registered as views by name.
WITH delays AS (
    SELECT 'assets' AS feed,
           (('0x' || substr(_id, 1, 8))::BIGINT * 1000000 - epoch_us(window_end)) / 1000000.0 AS delay
    FROM asset_store WHERE window_end IS NOT NULL
    UNION ALL
    SELECT 'exchanges' AS feed,
           (('0x' || substr(_id, 1, 8))::BIGINT * 1000000 - epoch_us(window_end)) / 1000000.0 AS delay
    FROM exchange_store WHERE window_end IS NOT NULL
)
SELECT feed, count(*) AS rows, min(delay) AS min_delay, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM delays
GROUP BY feed
