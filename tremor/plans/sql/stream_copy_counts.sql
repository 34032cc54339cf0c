SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT properties_updated) AS BIGINT) AS revisions,
       min(properties_updated) AS first_updated, max(properties_updated) AS last_updated
FROM stream_quakes GROUP BY id
