WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
            properties_mag DESC NULLS LAST, properties_place DESC NULLS LAST, properties_time DESC NULLS LAST,
            properties_tz DESC NULLS LAST, properties_url DESC NULLS LAST, properties_detail DESC NULLS LAST) AS rn
        FROM stream_quakes WHERE id IS NOT NULL)
    WHERE rn = 1
)
SELECT COALESCE(s.id, r.id) AS id, s.id IS NOT NULL AS in_stream, r.id IS NOT NULL AS in_raw,
       s.properties_updated AS stream_updated, CAST(json_extract(r.properties, '$.updated') AS BIGINT) AS raw_updated,
       s.properties_mag AS stream_magnitude, CAST(json_extract(r.properties, '$.mag') AS DOUBLE) AS raw_magnitude,
       s.properties_mag <> CAST(json_extract(r.properties, '$.mag') AS DOUBLE) AS magnitude_differs
FROM latest s FULL OUTER JOIN quake_raw r ON s.id = r.id
