-- asset_current_state: reference result in DuckDB over the landed tables, registered as views by name.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id DESC) AS rn FROM asset_store
)
SELECT id, rank, symbol, name, supply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr, window_end
FROM ranked
WHERE rn = 1
ORDER BY rank ASC NULLS FIRST, id ASC NULLS FIRST
