-- Attempts, failures and distinct messages per consumer.
SELECT consumer, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_share, count(DISTINCT message_id) AS messages
FROM (SELECT DISTINCT * FROM receive_attempts) GROUP BY consumer
