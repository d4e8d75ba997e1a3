WITH bouts AS (
    SELECT fighter AS name, fight_date AS day, (fight_date, fight_pk, side) AS place,
        kd, kds_received, sig_strike_attempts, sig_strike_landed, sig_strikes_avoided, sig_strikes_received,
        strike_attempts, strike_landed, strikes_avoided, strikes_received,
        sub_attempts, td_attempts, td_landed, tds_defended, tds_received
    FROM fighter_fights
),
earlier AS (
    SELECT
        fight_pk, side, fighter, fight_date, count(day) AS prior_bouts,
        list_append(arg_max_nulls_last(COLUMNS('^(kd|sig_|strike|sub_|td).*'), place, 3), NULL) AS "last_\0"
    FROM (SELECT fight_pk, side, fighter, fight_date FROM fighter_fights)
    LEFT JOIN bouts ON name = fighter AND day < fight_date
    GROUP BY fight_pk, side, fighter, fight_date
)
SELECT
    fight_pk, side, fighter, fight_date, prior_bouts,
    coalesce(list_avg(COLUMNS('last_(.*)')[:list_position(COLUMNS('last_(.*)'), NULL)]), 0) AS "\1"
FROM earlier
