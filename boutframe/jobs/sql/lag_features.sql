WITH bouts AS (
    SELECT fight_pk, side, fighter, res, fight_date,
        kd, kds_received, sig_strike_attempts, sig_strike_landed, sig_strikes_avoided, sig_strikes_received,
        strike_attempts, strike_landed, strikes_avoided, strikes_received,
        sub_attempts, td_attempts, td_landed, tds_defended, tds_received
    FROM fighter_fights
)
SELECT
    fight_pk, side, fighter, res,
    lag(COLUMNS(* EXCLUDE (fight_pk, side, fighter, res, fight_date)), 1) OVER history AS "\0_lag1",
    lag(COLUMNS(* EXCLUDE (fight_pk, side, fighter, res, fight_date)), 2) OVER history AS "\0_lag2",
    lag(COLUMNS(* EXCLUDE (fight_pk, side, fighter, res, fight_date)), 3) OVER history AS "\0_lag3"
FROM bouts
WINDOW history AS (PARTITION BY fighter ORDER BY fight_date NULLS LAST, fight_pk DESC, side)
