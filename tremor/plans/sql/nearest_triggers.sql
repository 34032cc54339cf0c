WITH {catalogue},
located AS (
    SELECT earthquake_id AS id, magnitude, latitude, longitude, epoch_us(event_timestamp) / 1000 AS t
    FROM catalogue
    WHERE event_timestamp IS NOT NULL AND magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
links AS (
    SELECT b.id, a.id AS trigger_id,
           log10((b.t - a.t) / (365.25 * 86400000)) - a.magnitude + 1.6 * log10(greatest(0.1, 2 * 6371.0 * asin(sqrt(least(1.0,
               power(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * power(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))))) AS link_strength
    FROM located b JOIN located a ON a.t < b.t
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(link_strength, 9), trigger_id) AS k FROM links
)
SELECT l.id AS earthquake_id, n.trigger_id, n.link_strength, coalesce(n.link_strength <= -5, false) AS triggered
FROM located l LEFT JOIN nearest n ON n.id = l.id AND n.k = 1
