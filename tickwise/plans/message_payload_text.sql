-- message_payload_text: reference result in DuckDB over the landed tables, registered as views by name.
SELECT topic, "partition", "offset", decode(value) AS value, timestamp FROM asset_messages
UNION ALL
SELECT topic, "partition", "offset", decode(value) AS value, timestamp FROM exchange_messages
