-- Messages admitted up to 262,144 UTF-8 bytes.
SELECT message_id, queue, CAST(strlen(body) AS BIGINT) AS body_bytes, strlen(body) <= 262144 AS admitted
FROM ticket_queue
