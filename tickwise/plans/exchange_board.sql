-- exchange_board: reference result in DuckDB over the landed tables, registered as views by name.
WITH newest AS (
    SELECT * FROM exchange_store ORDER BY _id DESC LIMIT 200
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY exchangeId ORDER BY _id) AS rn FROM newest
)
SELECT exchangeId, name, percentTotalVolume, rank, tradingPairs, volumeUsd
FROM ranked
WHERE rn = 1
ORDER BY rank ASC NULLS FIRST, exchangeId ASC NULLS FIRST
