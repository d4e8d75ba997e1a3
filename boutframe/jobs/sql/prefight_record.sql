WITH records AS (
    SELECT
        fight_pk, side, fighter, fight_date,
        coalesce(string_agg(CASE WHEN res IN ('W', 'L') THEN res ELSE '-' END, '') OVER earlier, '') AS results,
        CAST(fight_date - lag(fight_date) OVER earlier AS INTEGER) AS layoff_days
    FROM fighter_fights
    WHERE fighter IS NOT NULL AND fight_date IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY fighter ORDER BY fight_date, fight_pk, side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    fight_pk, side, fighter, fight_date,
    length(results) AS prior_bouts,
    length(results) - length(replace(results, 'W', '')) AS prior_wins,
    length(results) - length(replace(results, 'L', '')) AS prior_losses,
    length(rtrim(results, 'L')) - length(rtrim(results, 'W')) AS streak,
    layoff_days
FROM records
