WITH bouts AS (
    SELECT fight_pk, side, fighter, res, fight_date,
        kd, kds_received, sig_strike_attempts, sig_strike_landed, sig_strikes_avoided, sig_strikes_received,
        strike_attempts, strike_landed, strikes_avoided, strikes_received,
        sub_attempts, td_attempts, td_landed, tds_defended, tds_received
    FROM fighter_fights
),
earlier AS (
    SELECT
        fight_pk, side, fighter, res,
        [lag(COLUMNS(* EXCLUDE (fight_pk, side, fighter, res, fight_date)), 1) OVER history,
         lag(COLUMNS(* EXCLUDE (fight_pk, side, fighter, res, fight_date)), 2) OVER history,
         lag(COLUMNS(* EXCLUDE (fight_pk, side, fighter, res, fight_date)), 3) OVER history,
         NULL] AS "last_\0"
    FROM bouts
    WINDOW history AS (PARTITION BY fighter ORDER BY fight_date NULLS LAST, fight_pk DESC, side)
)
SELECT
    fight_pk, side, fighter, res,
    coalesce(list_avg(COLUMNS('last_(.*)')[:list_position(COLUMNS('last_(.*)'), NULL)]), 0) AS "\1"
FROM earlier
