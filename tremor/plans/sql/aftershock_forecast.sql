WITH {catalogue},
located AS (
    SELECT earthquake_id, magnitude, epoch_us(event_timestamp) // 1000 AS t, latitude, longitude FROM catalogue
    WHERE event_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
strong AS (SELECT * FROM located WHERE magnitude >= 5.5),
followers AS (
    SELECT s.earthquake_id, e.t - s.t AS delay
    FROM strong s JOIN located e ON e.t - s.t BETWEEN 1 AND CAST(7 AS BIGINT) * 86400000
    WHERE 2 * 6371.0 * asin(sqrt(least(1.0, power(sin((radians(e.latitude) - radians(s.latitude)) / 2), 2)
        + cos(radians(s.latitude)) * cos(radians(e.latitude)) * power(sin((radians(e.longitude) - radians(s.longitude)) / 2), 2)))) <= 100
),
sequences AS (
    SELECT s.earthquake_id, s.t, count(CASE WHEN delay <= 86400000 THEN 1 END) AS first_day,
           count(CASE WHEN delay > 86400000 THEN 1 END) AS rest
    FROM strong s LEFT JOIN followers USING (earthquake_id) GROUP BY ALL
)
SELECT earthquake_id, first_day,
       first_day * (SELECT (coalesce(sum(p.rest), 0) + 10.0) / (coalesce(sum(p.first_day), 0) + 10.0)
                    FROM sequences p WHERE p.t // 86400000 <= s.t // 86400000 - 7) AS expected_rest,
       CASE WHEN t + CAST(7 AS BIGINT) * 86400000 <= (SELECT max(t) FROM located) THEN rest END AS observed_rest
FROM sequences s
