SELECT
    a.fight_pk, a.fight_date, a.fighter AS fighter_a, b.fighter AS fighter_b, a.res AS res_a, b.res AS res_b,
    a.fighter || ' ' || b.fighter AS matchup
FROM fighter_fights AS a
JOIN fighter_fights AS b ON a.fight_pk = b.fight_pk AND a.side = 1 AND b.side = 2
