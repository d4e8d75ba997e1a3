WITH meetings AS (
    SELECT x.fighter AS fighter_x, y.fighter AS fighter_y, x.fight_pk,
        CASE WHEN x.side = 1 THEN x.fight_date ELSE y.fight_date END AS fight_date,
        x.res IS NOT DISTINCT FROM 'W' AS x_won,
        y.res IS NOT DISTINCT FROM 'W' AS y_won
    FROM fighter_fights AS x JOIN fighter_fights AS y ON x.fight_pk = y.fight_pk AND x.fighter < y.fighter
)
SELECT
    fighter_x, fighter_y, count(*) AS meetings,
    count(*) FILTER (x_won) AS wins_x, count(*) FILTER (y_won) AS wins_y,
    min(fight_date) AS first_date, max(fight_date) AS last_date,
    first(CASE WHEN x_won = y_won THEN NULL WHEN x_won THEN fighter_x ELSE fighter_y END
          ORDER BY fight_date DESC NULLS LAST, fight_pk DESC) AS last_winner
FROM meetings
GROUP BY fighter_x, fighter_y
HAVING count(*) > 1
