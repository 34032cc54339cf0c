SELECT region_name, CAST(count(DISTINCT id) AS BIGINT) AS estimated_events
FROM (SELECT id, trim(split_part(properties_place, ',', 2), ' ') AS region_name
      FROM stream_quakes WHERE id IS NOT NULL)
WHERE region_name IS NOT NULL AND region_name <> ''
GROUP BY region_name
ORDER BY estimated_events DESC, region_name ASC
LIMIT 20
