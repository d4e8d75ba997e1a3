WITH bouts AS (
    SELECT row_id, side, fighter, fight_date, fight_pk, batch_id = max(batch_id) OVER () AS is_new,
        kd, kds_received, sig_strike_attempts, sig_strike_landed, sig_strikes_avoided, sig_strikes_received,
        strike_attempts, strike_landed, strikes_avoided, strikes_received,
        sub_attempts, td_attempts, td_landed, tds_defended, tds_received
    FROM {{fighter_rows}}
    JOIN (SELECT row_id, fight_pk FROM {{clean_fights}}) USING (fight_pk)
    JOIN (SELECT row_id, batch_id FROM fights_raw) USING (row_id)
),
earlier AS (
    SELECT
        moment, row_id, side, is_new, fighter,
        [lag(COLUMNS('^(kd|sig_|strike|sub_|td).*'), 1) OVER history,
         lag(COLUMNS('^(kd|sig_|strike|sub_|td).*'), 2) OVER history,
         lag(COLUMNS('^(kd|sig_|strike|sub_|td).*'), 3) OVER history,
         NULL] AS "last_\0"
    FROM (SELECT 'after' AS moment, * FROM bouts UNION ALL SELECT 'before', * FROM bouts WHERE NOT is_new)
    WINDOW history AS (PARTITION BY moment, fighter ORDER BY fight_date NULLS LAST, fight_pk DESC, side)
),
form AS (
    SELECT
        moment, row_id, side, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change_type, fighter,
        coalesce(list_avg(COLUMNS('last_(.*)')[:list_position(COLUMNS('last_(.*)'), NULL)]), 0) AS "\1"
    FROM earlier
)
SELECT * EXCLUDE (moment) FROM form WHERE moment = 'after'
EXCEPT
SELECT * EXCLUDE (moment) FROM form WHERE moment = 'before'
