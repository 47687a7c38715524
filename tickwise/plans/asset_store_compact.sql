-- asset_store_compact: reference result in DuckDB over the landed tables, registered as views by name.
WITH flagged AS (
    SELECT *, (window_start IS NOT NULL AND window_end IS NOT NULL) AS matched FROM asset_store
), ranked AS (
    SELECT *,
           CASE WHEN matched
                THEN row_number() OVER (PARTITION BY id, window_start, matched ORDER BY _id DESC)
                ELSE 1 END AS rn
    FROM flagged
)
SELECT * EXCLUDE (matched, rn) FROM ranked WHERE rn = 1
