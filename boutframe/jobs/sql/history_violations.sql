WITH sides AS (
    SELECT row_id, COLUMNS('fighter_1_(.*)') AS "\1" FROM fights_raw
    UNION ALL
    SELECT row_id, COLUMNS('fighter_2_(.*)') AS "\1" FROM fights_raw
),
counts AS {{side_stats_long}},
broken AS (
    SELECT row_id, 'bad_date' AS rule_name FROM {{clean_fights}} WHERE fight_date IS NULL
    UNION SELECT row_id, 'no_name' FROM sides WHERE regexp_full_match(coalesce(fighter, ''), '[\s\pZ]*')
    UNION SELECT row_id, 'same_name' FROM fights_raw WHERE fighter_1_fighter = fighter_2_fighter
    UNION SELECT row_id, 'null_count' FROM counts WHERE stat_value IS NULL
    UNION SELECT row_id, 'negative_count' FROM counts WHERE stat_value < 0
    UNION SELECT row_id, 'landed_over_attempts' FROM sides
        WHERE sig_strike_landed > sig_strike_attempts OR strike_landed > strike_attempts
           OR td_landed > td_attempts
    UNION SELECT row_id, 'sig_over_total' FROM sides
        WHERE sig_strike_landed > strike_landed OR sig_strike_attempts > strike_attempts
    UNION SELECT row_id, 'bad_result' FROM fights_raw
        WHERE coalesce(fighter_1_res || '/' || fighter_2_res, '') NOT IN ('W/L', 'L/W', 'D/D', 'N/D')
    UNION SELECT row_id, 'repeated_fight' FROM fights_raw
        QUALIFY row_number() OVER (PARTITION BY fights ORDER BY row_id) > 1
)
SELECT row_id, rule_name, fights FROM broken JOIN fights_raw USING (row_id)
