WITH {catalogue},
tenths AS (
    SELECT trim(split_part(location_description, ',', 2), ' ') AS region_name, floor(magnitude * 10) AS tenth
    FROM catalogue
    WHERE magnitude IS NOT NULL
),
ranked AS (
    SELECT region_name, tenth, row_number() OVER (PARTITION BY region_name ORDER BY n DESC, tenth DESC) AS k
    FROM (SELECT region_name, tenth, count(*) AS n FROM tenths GROUP BY region_name, tenth)
),
fitted AS (
    SELECT t.region_name, count(*) AS events, any_value(r.tenth) / 10 AS completeness,
           count(*) FILTER (WHERE t.tenth >= r.tenth) AS complete_events,
           log10(exp(1)) / (avg(t.tenth - r.tenth) FILTER (WHERE t.tenth >= r.tenth) / 10 + 0.05) AS slope
    FROM tenths t JOIN ranked r ON t.region_name IS NOT DISTINCT FROM r.region_name AND r.k = 1
    GROUP BY t.region_name
)
SELECT *, slope / sqrt(complete_events) AS slope_error FROM fitted
