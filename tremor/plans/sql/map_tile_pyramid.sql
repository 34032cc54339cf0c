WITH {catalogue},
located AS (
    SELECT CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS lon, radians(latitude) AS phi, latitude, magnitude
    FROM catalogue
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
tiled AS (
    SELECT z AS zoom, CAST(floor((lon + 180) / 360 * pow(2, z)) AS INTEGER) AS x,
           CASE WHEN latitude > 85.0511 THEN 0 WHEN latitude < -85.0511 THEN CAST(pow(2, z) AS INTEGER) - 1
                ELSE CAST(floor((1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2 * pow(2, z)) AS INTEGER) END AS y,
           magnitude
    FROM located, (SELECT unnest(range(13)) AS z)
)
SELECT CAST(zoom AS INTEGER) AS zoom, x, y, count(*) AS events, max(magnitude) AS max_magnitude FROM tiled GROUP BY ALL
