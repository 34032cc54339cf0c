WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
            properties_mag DESC NULLS LAST, properties_place DESC NULLS LAST, properties_time DESC NULLS LAST,
            properties_tz DESC NULLS LAST, properties_url DESC NULLS LAST, properties_detail DESC NULLS LAST) AS rn
        FROM stream_quakes WHERE id IS NOT NULL)
    WHERE rn = 1
)
SELECT id, make_timestamp(properties_time * 1000) AS utc_time, properties_tz AS tz_minutes,
       make_timestamp(properties_time * 1000) + to_minutes(properties_tz) AS local_time
FROM latest
