SELECT poll_id, endpoint_id, requested_at, encode(body) AS value FROM feed_polls
WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
