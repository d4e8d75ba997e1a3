SELECT
    weight_class, CAST(year(fight_date) AS INTEGER) AS season, stat, fighter,
    CAST(sum(amount) AS BIGINT) AS stat_total,
    CAST(rank() OVER (PARTITION BY weight_class, season, stat ORDER BY sum(amount) DESC) AS INTEGER) AS place
FROM fighter_fights UNPIVOT (amount FOR stat IN (sig_strike_landed, kd, td_landed, sub_attempts))
WHERE fight_date IS NOT NULL AND fighter <> 'Unknown Fighter'
GROUP BY weight_class, season, stat, fighter
HAVING sum(amount) > 0
QUALIFY place <= 3
