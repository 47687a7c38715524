-- exchange_board_replay: reference result in DuckDB over the landed tables, registered as views by name.
WITH stored AS (
    SELECT *, ('0x' || substr(_id, 1, 8))::BIGINT AS inserted FROM exchange_store
), visible AS (
    SELECT r.refresh_id, r.refreshed_at, s.*,
           row_number() OVER (PARTITION BY r.refresh_id ORDER BY s._id DESC) AS recency
    FROM refresh_log r JOIN stored s ON s.inserted <= epoch(r.refreshed_at)
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY refresh_id, exchangeId ORDER BY _id) AS rn
    FROM visible WHERE recency <= 200
)
SELECT refresh_id, refreshed_at AS snapshot_ts, exchangeId, name, percentTotalVolume, rank, tradingPairs, volumeUsd
FROM boards
WHERE rn = 1
