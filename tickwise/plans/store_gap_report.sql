-- store_gap_report: reference result in DuckDB over the landed tables, registered as views by name.
WITH keyed AS (
    SELECT 'assets' AS feed, id AS key_value, window_start FROM asset_store WHERE window_start IS NOT NULL
    UNION ALL
    SELECT 'exchanges' AS feed, exchangeId AS key_value, window_start FROM exchange_store WHERE window_start IS NOT NULL
), per_key AS (
    SELECT feed, key_value, min(window_start) AS first_window_start, max(window_start) AS last_window_start,
           count(DISTINCT window_start) AS stored_windows
    FROM keyed
    GROUP BY feed, key_value
)
SELECT feed, key_value, first_window_start, last_window_start, stored_windows,
       (epoch(last_window_start) - epoch(first_window_start))::BIGINT // 5 + 1 - stored_windows AS missing_windows
FROM per_key
