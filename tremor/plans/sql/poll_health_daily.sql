SELECT endpoint_id, CAST(requested_at AS DATE) AS poll_date, CAST(count(*) AS BIGINT) AS polls,
       CAST(count(*) FILTER (WHERE status_code = 200) AS BIGINT) AS ok_polls,
       CAST(count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS BIGINT) AS error_polls,
       CAST(count(*) FILTER (WHERE status_code IS NULL) AS BIGINT) AS no_response,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM feed_polls GROUP BY 1, 2
