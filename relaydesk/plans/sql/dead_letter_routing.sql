-- Delivered within three tries, dead after three failures, else pending.
WITH a AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY attempt_seq) AS try
    FROM (SELECT DISTINCT * FROM receive_attempts)
), s AS (
    SELECT message_id, min(try) FILTER (WHERE ok) AS success_attempt,
           count(*) FILTER (WHERE NOT ok) AS failures, count(*) AS tried
    FROM a WHERE try <= 3 GROUP BY message_id
)
SELECT q.message_id,
       CASE WHEN s.success_attempt IS NOT NULL THEN 'delivered'
            WHEN coalesce(s.failures, 0) >= 3 THEN 'dead' ELSE 'pending' END AS state,
       CAST(s.success_attempt AS INTEGER) AS success_attempt, CAST(coalesce(s.failures, 0) AS INTEGER) AS failures
FROM ticket_queue q LEFT JOIN s USING (message_id)
