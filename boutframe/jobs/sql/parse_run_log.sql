WITH parts AS (
    SELECT line_id, index_url, regexp_extract(
        log_line,
        '^[\s\pZ]*(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?): (\d{1,9}) fights scraped[\s\pZ]*$',
        ['moment', 'attempted']
    ) AS line
    FROM run_log_lines
),
runs AS (
    SELECT line_id, index_url, TRY_CAST(line.moment AS TIMESTAMP) AS run_at,
        TRY_CAST(line.attempted AS BIGINT) AS fights_attempted
    FROM parts
)
SELECT *, CAST(
    date_diff('day', lag(run_at::DATE) OVER (PARTITION BY index_url ORDER BY run_at, line_id), run_at::DATE)
AS INTEGER) AS gap_days
FROM runs
WHERE run_at IS NOT NULL
