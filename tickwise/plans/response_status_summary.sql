-- response_status_summary: reference result in DuckDB over the landed tables, registered as views by name.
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
)
SELECT feed, outcome, count(*) AS responses,
       sum(CASE WHEN outcome = 'accepted' THEN json_array_length(body, '$.data') ELSE 0 END)::BIGINT AS records,
       avg(seconds) AS mean_seconds
FROM outcomes
GROUP BY feed, outcome
