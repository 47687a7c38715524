-- rescale_prices: reference result in DuckDB over the landed tables, registered as views by name.
WITH newest AS (
    SELECT * FROM asset_store ORDER BY _id DESC LIMIT 300
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id) AS rn FROM newest
), screened AS (
    SELECT *, CASE
               WHEN priceUsd < 100 THEN 1
               WHEN priceUsd = 100 THEN NULL
               WHEN priceUsd <= 1000 THEN 10
               WHEN priceUsd <= 10000 THEN 100
               WHEN priceUsd <= 20000 THEN 200
               WHEN priceUsd <= 30000 THEN 300
               WHEN priceUsd <= 40000 THEN 400
               WHEN priceUsd <= 50000 THEN 500
               ELSE 600
           END::INTEGER AS divisor
    FROM ranked
    WHERE rn = 1
      AND (symbol IS NULL OR symbol NOT IN ('WBTC', 'BTCB'))
      AND priceUsd IS NOT NULL AND NOT isnan(priceUsd) AND priceUsd >= 50
)
SELECT id, rank,
       CASE WHEN divisor > 1 THEN '(' || symbol || ') * ' || divisor ELSE symbol END AS symbol,
       name, supply, marketCapUsd, volumeUsd24Hr, priceUsd / divisor AS priceUsd, changePercent24Hr, vwap24Hr,
       divisor
FROM screened
WHERE divisor IS NOT NULL
