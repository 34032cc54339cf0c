WITH records AS (
    SELECT id, properties, geometry, 0 AS src, loaded_at AS load_time, NULL::BIGINT AS load_id FROM quake_raw
    UNION ALL
    SELECT l.id, l.properties, l.geometry, 1, t.load_time, l.load_id
    FROM load_features l
    JOIN (SELECT load_id, min(loaded_at) AS load_time FROM load_features GROUP BY load_id) t USING (load_id)
),
batch AS (
    SELECT id, properties->>'$.place' AS place, CAST(properties->>'$.mag' AS DOUBLE) AS mag,
           CAST(properties->>'$.time' AS BIGINT) AS time, CAST(properties->>'$.updated' AS BIGINT) AS updated,
           CAST(geometry->'$.coordinates'->>0 AS DOUBLE) AS longitude,
           CAST(geometry->'$.coordinates'->>1 AS DOUBLE) AS latitude
    FROM records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY src DESC, load_time DESC, load_id DESC,
                               CAST(properties->>'$.updated' AS BIGINT) DESC NULLS LAST,
                               properties DESC NULLS LAST, geometry DESC NULLS LAST) = 1
),
stream AS (
    SELECT * FROM stream_quakes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties_updated DESC NULLS LAST,
                               properties_mag DESC NULLS LAST, properties_place DESC NULLS LAST,
                               properties_time DESC NULLS LAST, properties_tz DESC NULLS LAST,
                               properties_url DESC NULLS LAST, properties_detail DESC NULLS LAST) = 1
),
sided AS (
    SELECT b.*, s.*, coalesce(s.id, b.id) AS event_id,
           b.id IS NULL OR (s.id IS NOT NULL AND coalesce(s.properties_updated > b.updated,
                                                          s.properties_updated IS NOT NULL)) AS streamed
    FROM batch b FULL JOIN stream s ON b.id = s.id
)
SELECT event_id AS id, CASE WHEN streamed THEN 'stream' ELSE 'batch' END AS source,
       CASE WHEN streamed THEN properties_mag ELSE mag END AS magnitude,
       CASE WHEN streamed THEN properties_place ELSE place END AS location_description,
       make_timestamp(1000 * CASE WHEN streamed THEN properties_time ELSE time END) AS event_timestamp,
       CASE WHEN streamed THEN properties_updated ELSE updated END AS updated, latitude, longitude
FROM sided
