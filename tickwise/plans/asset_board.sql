-- asset_board: reference result in DuckDB over the landed tables, registered as views by name.
WITH newest AS (
    SELECT * FROM asset_store ORDER BY _id DESC LIMIT 300
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id) AS rn FROM newest
)
SELECT id, rank, symbol, name, supply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr
FROM ranked
WHERE rn = 1
ORDER BY rank ASC NULLS FIRST, id ASC NULLS FIRST
