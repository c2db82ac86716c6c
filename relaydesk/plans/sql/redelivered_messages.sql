-- Messages delivered in two or more batches, on both telemetry queues.
WITH m AS (
    SELECT DISTINCT 'activity' AS queue, msg_id, batch_id, body FROM activity_messages
    UNION ALL
    SELECT DISTINCT 'vitals' AS queue, msg_id, batch_id, body FROM vitals_messages
)
SELECT queue, msg_id, count(DISTINCT batch_id) AS deliveries, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(DISTINCT body) <= 1 AND (count(body) = 0 OR count(body) = count(*)) AS same_body
FROM m GROUP BY queue, msg_id HAVING count(DISTINCT batch_id) >= 2
