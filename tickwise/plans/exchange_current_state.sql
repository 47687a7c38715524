-- exchange_current_state: reference result in DuckDB over the landed tables, registered as views by name.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY exchangeId ORDER BY _id DESC) AS rn FROM exchange_store
)
SELECT exchangeId, name, percentTotalVolume, rank, tradingPairs, volumeUsd, window_end
FROM ranked
WHERE rn = 1
