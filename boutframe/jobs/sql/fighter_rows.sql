WITH bouts AS {{clean_fights}},
sides AS (
    SELECT fight_pk, 1 AS side, COLUMNS('fighter_1_(.*)') AS "\1" FROM bouts
    UNION ALL
    SELECT fight_pk, 2 AS side, COLUMNS('fighter_2_(.*)') AS "\1" FROM bouts
)
SELECT
    bouts.fight_pk, own.side, fight_date, own.fighter, finish_method, finish_time,
    own.kd, other.kd AS kds_received, own.pass, own.res, own.rev, round_finished, rounds,
    own.sig_strike_attempts / nullif(own.strike_attempts, 0) AS sig_reg_mixture,
    (own.sig_strike_landed + own.strike_landed)
        / nullif(own.sig_strike_attempts + own.strike_attempts, 0) AS sig_reg_percent,
    own.sig_strike_attempts, own.sig_strike_landed, own.sig_strike_percent,
    other.sig_strike_attempts - other.sig_strike_landed AS sig_strikes_avoided,
    other.sig_strike_landed AS sig_strikes_received,
    own.strike_attempts, own.strike_landed,
    own.strike_landed / nullif(own.strike_attempts, 0) AS strike_percent,
    other.strike_attempts - other.strike_landed AS strikes_avoided,
    other.strike_landed AS strikes_received,
    own.sub_attempts, own.td_attempts, own.td_landed, own.td_percent,
    other.td_attempts - other.td_landed AS tds_defended,
    other.td_landed AS tds_received,
    weight_class
FROM bouts
JOIN sides AS own ON own.fight_pk = bouts.fight_pk
JOIN sides AS other ON other.fight_pk = bouts.fight_pk AND other.side <> own.side
