-- feed_freshness: reference result in DuckDB over the landed tables, registered as views by name.
WITH seen AS (
    SELECT 'assets' AS feed, epoch_us("timestamp") AS us FROM asset_messages
    UNION ALL
    SELECT 'exchanges', epoch_us("timestamp") FROM exchange_messages
), stored AS (
    SELECT 'assets' AS feed, ('0x' || substr(_id, 1, 8))::BIGINT * 1000000 AS us, epoch_us(window_end) AS end_us FROM asset_store
    UNION ALL
    SELECT 'exchanges', ('0x' || substr(_id, 1, 8))::BIGINT * 1000000, epoch_us(window_end) FROM exchange_store
), minutes AS (
    SELECT feed, us // 60000000 AS m FROM seen
    UNION
    SELECT feed, us // 60000000 FROM stored
), newest AS (
    SELECT feed, m,
           (SELECT max(us) FROM seen s WHERE s.feed = minutes.feed AND s.us < (m + 1) * 60000000) AS record_us,
           (SELECT max(end_us) FROM stored s WHERE s.feed = minutes.feed AND s.us < (m + 1) * 60000000) AS end_us
    FROM minutes
)
SELECT feed, make_timestamp(m * 60000000) AS minute, make_timestamp(record_us) AS newest_record,
       make_timestamp(end_us) AS newest_window_end, (record_us - end_us) / 1000000.0 AS lag_seconds
FROM newest
