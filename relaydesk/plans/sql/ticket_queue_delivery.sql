-- State of every message as of the latest time in the inputs.
WITH t AS (
    SELECT max(x) AS as_of FROM (SELECT enqueued_at AS x FROM ticket_queue
                                 UNION ALL SELECT attempted_at FROM receive_attempts)
), a AS (
    SELECT r.*, row_number() OVER (PARTITION BY message_id ORDER BY attempt_seq) AS try
    FROM (SELECT DISTINCT * FROM receive_attempts) r, t WHERE r.attempted_at <= t.as_of
), s AS (
    SELECT message_id, count(*) AS attempts,
           min(try) FILTER (WHERE ok AND try <= 3) AS success_attempt,
           count(*) FILTER (WHERE NOT ok AND try <= 3) AS failures
    FROM a GROUP BY message_id
)
SELECT q.message_id, q.queue, q.enqueued_at, CAST(strlen(q.body) AS BIGINT) AS body_bytes,
       CAST(coalesce(s.attempts, 0) AS INTEGER) AS attempts,
       CASE WHEN strlen(q.body) > 262144 THEN 'rejected'
            WHEN s.success_attempt IS NOT NULL THEN 'delivered'
            WHEN coalesce(s.failures, 0) >= 3 THEN
                 CASE WHEN epoch(t.as_of) - epoch(q.enqueued_at) >= 1209600 THEN 'dead_expired' ELSE 'dead' END
            ELSE CASE WHEN epoch(t.as_of) - epoch(q.enqueued_at) >= 86400 THEN 'expired' ELSE 'pending' END
       END AS state
FROM ticket_queue q CROSS JOIN t LEFT JOIN s USING (message_id)
WHERE q.enqueued_at <= t.as_of
