-- asset_board_replay: reference result in DuckDB over the landed tables, registered as views by name.
WITH refreshes AS (SELECT * FROM refresh_log), stored AS (
    SELECT *, ('0x' || substr(_id, 1, 8))::BIGINT AS inserted FROM asset_store
), visible AS (
    SELECT r.refresh_id, r.refreshed_at, s.*,
           row_number() OVER (PARTITION BY r.refresh_id ORDER BY s._id DESC) AS recency
    FROM refreshes r JOIN stored s ON s.inserted <= epoch(r.refreshed_at)
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY refresh_id, id ORDER BY _id) AS rn
    FROM visible WHERE recency <= 300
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
    FROM boards
    WHERE rn = 1
      AND (symbol IS NULL OR symbol NOT IN ('WBTC', 'BTCB'))
      AND priceUsd IS NOT NULL AND NOT isnan(priceUsd) AND priceUsd >= 50
), replay AS (
    SELECT refresh_id, refreshed_at AS snapshot_ts, id, rank,
       CASE WHEN divisor > 1 THEN '(' || symbol || ') * ' || divisor ELSE symbol END AS symbol,
       name, supply, marketCapUsd, volumeUsd24Hr, priceUsd / divisor AS priceUsd, changePercent24Hr, vwap24Hr,
       divisor
    FROM screened
    WHERE divisor IS NOT NULL
)
SELECT * FROM replay
