WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY index_url ORDER BY run_at, fights_attempted) AS place,
        count(*) OVER (PARTITION BY index_url) AS last_place
    FROM (SELECT DISTINCT index_url, run_at, fights_attempted FROM {{parse_run_log}})
),
idle AS (
    SELECT *, place - row_number() OVER (PARTITION BY index_url ORDER BY place) AS streak
    FROM runs WHERE fights_attempted = 0
)
SELECT index_url, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS runs,
    bool_or(place = last_place) AS ongoing
FROM idle
GROUP BY index_url, streak
HAVING count(*) >= 3
