-- newest_asset_rows: reference result in DuckDB over the landed tables, registered as views by name.
SELECT * FROM asset_store ORDER BY _id DESC LIMIT 300
