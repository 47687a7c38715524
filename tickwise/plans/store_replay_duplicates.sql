-- store_replay_duplicates: reference result in DuckDB over the landed tables, registered as views by name.
SELECT 'assets' AS feed, min(_id) AS first_id, max(_id) AS last_id, id AS key_value,
       batch_id, window_start, count(*) AS copies
FROM asset_store
GROUP BY id, rank, symbol, name, supply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr,
         vwap24Hr, batch_id, window_start, window_end
HAVING count(*) > 1
UNION ALL
SELECT 'exchanges' AS feed, min(_id) AS first_id, max(_id) AS last_id, exchangeId AS key_value,
       batch_id, window_start, count(*) AS copies
FROM exchange_store
GROUP BY exchangeId, name, rank, percentTotalVolume, volumeUsd, tradingPairs, batch_id, window_start, window_end
HAVING count(*) > 1
