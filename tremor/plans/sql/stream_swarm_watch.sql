WITH {stream_survivors},
sightings AS (
    SELECT trim(split_part(properties_place, ',', 2)) AS region_name, id, properties_time AS t, properties_mag AS mag
    FROM survivors WHERE id IS NOT NULL AND properties_time IS NOT NULL
),
gaps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY region_name ORDER BY t) > 6 * 3600000, true) AS starts
    FROM sightings WHERE region_name <> ''
),
chained AS (
    SELECT *, count_if(starts) OVER (PARTITION BY region_name ORDER BY t) AS chain FROM gaps
)
SELECT region_name, make_timestamp(min(t) * 1000) AS first_time, make_timestamp(max(t) * 1000) AS last_time,
       count(DISTINCT id) AS events, max(mag) AS max_magnitude
FROM chained GROUP BY region_name, chain HAVING count(DISTINCT id) >= 3
