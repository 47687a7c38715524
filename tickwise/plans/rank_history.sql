-- rank_history: reference result in DuckDB over the landed tables, registered as views by name.
WITH stored AS (
    SELECT 'assets' AS feed, id AS key_value, window_start, rank, _id FROM asset_store
    UNION ALL
    SELECT 'exchanges', exchangeId, window_start, rank, _id FROM exchange_store
),
newest AS (
    SELECT * FROM stored
    WHERE key_value IS NOT NULL AND window_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, key_value, window_start ORDER BY _id DESC) = 1
),
marked AS (
    SELECT *, rank IS DISTINCT FROM lag(rank) OVER w AS starts
    FROM newest WHERE rank IS NOT NULL
    WINDOW w AS (PARTITION BY feed, key_value ORDER BY window_start)
),
periods AS (
    SELECT *, sum(starts::int) OVER (PARTITION BY feed, key_value ORDER BY window_start) AS period FROM marked
),
held AS (
    SELECT feed, key_value, any_value(rank) AS rank, min(window_start) AS valid_from, count(*) AS windows
    FROM periods GROUP BY feed, key_value, period
)
SELECT feed, key_value, rank, valid_from,
       lead(valid_from) OVER (PARTITION BY feed, key_value ORDER BY valid_from) AS valid_to, windows
FROM held
