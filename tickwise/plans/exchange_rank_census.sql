-- exchange_rank_census: reference result in DuckDB over the landed tables, registered as views by name.
WITH newest AS (
    SELECT * FROM exchange_store ORDER BY _id DESC LIMIT 73
)
SELECT rank, count(*) AS rows
FROM newest
GROUP BY rank
ORDER BY rank ASC NULLS FIRST
