WITH {catalogue}, {snapshot_rows},
strong AS (
    SELECT earthquake_id AS strong_id, epoch_us(event_timestamp) // 1000 AS t, latitude, longitude
    FROM catalogue
    WHERE magnitude >= 6 AND event_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
numbers AS (
    SELECT poll_id, id, json_type(properties, '$.time') AS time_kind, json_extract_string(properties, '$.time') AS time_text,
           json_type(properties, '$.mag') AS mag_kind, json_extract_string(properties, '$.mag') AS mag_text,
           TRY_CAST(json_extract_string(geometry, '$.coordinates[0]') AS DOUBLE) AS longitude,
           TRY_CAST(json_extract_string(geometry, '$.coordinates[1]') AS DOUBLE) AS latitude
    FROM raw_rows JOIN feed_polls USING (poll_id)
    WHERE feed_polls.endpoint_id = 1 AND id IS NOT NULL
),
pairs AS (
    SELECT n.id, strong_id, poll_id, CASE WHEN mag_kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(mag_text AS DOUBLE) END AS mag,
           2 * 6371.0 * asin(sqrt(least(1.0, power(sin((radians(n.latitude) - radians(s.latitude)) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(n.latitude)) * power(sin((radians(n.longitude) - radians(s.longitude)) / 2), 2)))) AS km
    FROM numbers n JOIN strong s
      ON n.id <> s.strong_id AND time_kind IN ('BIGINT', 'UBIGINT')
     AND CAST(time_text AS BIGINT) - s.t BETWEEN 1 AND CAST(7 AS BIGINT) * 86400000
),
near AS (SELECT *, min(poll_id) OVER (PARTITION BY id, strong_id) AS first_poll_id FROM pairs WHERE km <= 100)
SELECT id, strong_id, first_poll_id, max(mag) AS magnitude, min(km) AS distance_km
FROM near WHERE poll_id = first_poll_id GROUP BY ALL
