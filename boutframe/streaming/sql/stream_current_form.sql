WITH bouts AS (
    SELECT fighter, fight_date, (fight_date, fight_pk, side) AS place,
        kd, kds_received, sig_strike_attempts, sig_strike_landed, sig_strikes_avoided, sig_strikes_received,
        strike_attempts, strike_landed, strikes_avoided, strikes_received,
        sub_attempts, td_attempts, td_landed, tds_defended, tds_received
    FROM fighter_fights
    WHERE fighter IS NOT NULL AND fight_date IS NOT NULL
),
latest AS (
    SELECT
        fighter, count(*) AS bouts, max(fight_date) AS last_date,
        list_append(list(COLUMNS('^(kd|sig_|strike|sub_|td).*') ORDER BY place DESC)[:3], NULL) AS "recent_\0"
    FROM bouts
    GROUP BY fighter
)
SELECT
    fighter, bouts, last_date,
    coalesce(list_avg(COLUMNS('recent_(.*)')[:list_position(COLUMNS('recent_(.*)'), NULL)]), 0) AS "\1"
FROM latest
