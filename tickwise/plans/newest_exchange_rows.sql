-- newest_exchange_rows: reference result in DuckDB over the landed tables, registered as views by name.
SELECT * FROM exchange_store ORDER BY _id DESC LIMIT 200
