WITH ok AS (
    SELECT poll_id, endpoint_id, body, lag(body) OVER w AS prev_body, lag(poll_id) OVER w AS previous_poll_id
    FROM feed_polls WHERE status_code = 200 AND body IS NOT NULL
    WINDOW w AS (PARTITION BY endpoint_id ORDER BY poll_id)
)
SELECT poll_id, endpoint_id, previous_poll_id FROM ok WHERE body = prev_body
