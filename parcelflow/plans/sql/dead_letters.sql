-- The events without a successful attempt.
SELECT event_id, count(*) AS attempts, max(attempted_at) AS last_attempt_at,
       last(error_text ORDER BY attempted_at, attempt_id) AS last_error, if(attempts >= 5, 'dead', 'retry') AS state,
       last_attempt_at + to_minutes([1, 2, 4, 8][attempts]) AS next_retry_at
FROM send_attempts
WHERE event_id <> ''
GROUP BY event_id
HAVING count(*) FILTER (success) = 0
