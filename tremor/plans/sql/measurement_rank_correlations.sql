WITH {catalogue},
named AS (
    SELECT row_number() OVER () AS row_id, [CAST(magnitude AS DOUBLE), significance_score, depth_km, stations_count] AS v FROM catalogue
),
columns_ AS (SELECT unnest(range(1, 5)) AS i, unnest(['magnitude', 'significance_score', 'depth_km', 'stations_count']) AS name),
pairs AS (SELECT a.i AS i, b.i AS j, a.name AS first_column, b.name AS second_column FROM columns_ a JOIN columns_ b ON a.i < b.i),
filled AS (
    SELECT first_column, second_column, v[i] AS x, v[j] AS y
    FROM pairs LEFT JOIN named ON v[i] IS NOT NULL AND v[j] IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY first_column, second_column ORDER BY x)
              + (count(*) OVER (PARTITION BY first_column, second_column, x) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY first_column, second_column ORDER BY y)
              + (count(*) OVER (PARTITION BY first_column, second_column, y) - 1) / 2 AS ry
    FROM filled
)
SELECT first_column, second_column, count(x) AS n, corr(rx, ry) AS rank_correlation FROM ranked GROUP BY ALL
