-- exchange_market_share: reference result in DuckDB over the landed tables, registered as views by name.
WITH newest AS (
    SELECT * FROM exchange_store ORDER BY _id DESC LIMIT 200
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY exchangeId ORDER BY _id) AS rn FROM newest
), filled AS (
    SELECT coalesce(exchangeId, '0') AS exchangeId, coalesce(name, '0') AS name,
           coalesce(percentTotalVolume, 0) AS percentTotalVolume, coalesce(rank, 0) AS rank,
           coalesce(tradingPairs, 0) AS tradingPairs, coalesce(volumeUsd, 0) AS volumeUsd
    FROM ranked WHERE rn = 1
), kept AS (
    SELECT name, sum(percentTotalVolume) AS percentTotalVolume FROM filled
    WHERE percentTotalVolume >= 1 GROUP BY name
)
SELECT name, percentTotalVolume, percentTotalVolume / nullif((SELECT sum(percentTotalVolume) FROM kept), 0) * 100 AS share_pct
FROM kept
