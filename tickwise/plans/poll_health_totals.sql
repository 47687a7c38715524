-- poll_health_totals: reference result in DuckDB over the landed tables, registered as views by name.
WITH responses AS (
    SELECT DISTINCT poll_id, feed, started_at, finished_at, status, body FROM poll_log
), outcomes AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'connection_error'
                WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.data') = 'ARRAY' THEN 'accepted'
                WHEN status = 200 THEN 'bad_body'
                ELSE 'http_' || status
           END AS outcome,
           (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS seconds
    FROM responses
), rounds AS (
    SELECT poll_id,
           (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000000.0 AS elapsed_seconds,
           coalesce(bool_or(feed = 'exchanges' AND outcome = 'accepted'), false) AS exchanges_ok,
           coalesce(bool_or(feed = 'assets' AND outcome = 'accepted'), false) AS assets_ok
    FROM outcomes
    GROUP BY poll_id
)
SELECT count(*) AS rounds, count(*) FILTER (WHERE exchanges_ok) AS exchange_successes,
       count(*) FILTER (WHERE assets_ok) AS asset_successes, avg(elapsed_seconds) AS mean_round_seconds
FROM rounds
