-- store_batch_sizes: reference result in DuckDB over the landed tables, registered as views by name.
WITH rows AS (
    SELECT 'assets' AS feed, batch_id, to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AS inserted, window_end
    FROM asset_store
    UNION ALL
    SELECT 'exchanges' AS feed, batch_id, to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AS inserted, window_end
    FROM exchange_store
)
SELECT feed, batch_id, count(*) AS rows, min(inserted) AS first_inserted, max(inserted) AS last_inserted,
       count(DISTINCT window_end) AS windows
FROM rows
GROUP BY feed, batch_id
