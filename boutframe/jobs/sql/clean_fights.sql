WITH dated AS (
    SELECT *, CAST(try_strptime(
        regexp_extract(date_text, '^[\s\pZ]*([A-Za-z]+ \d\d?, \d{4})[\s\pZ]*$', 1), ['%B %d, %Y', '%b %d, %Y']
    ) AS DATE) AS fight_date
    FROM fights_raw
)
SELECT
    row_id,
    row_number() OVER (ORDER BY fight_date NULLS FIRST, row_id) AS fight_pk,
    fight_date,
    fighter_1_fighter, fighter_1_kd, fighter_1_sig_strike_landed, fighter_1_sig_strike_attempts,
    CASE WHEN fighter_1_sig_strike_landed = 0 AND fighter_1_sig_strike_attempts = 0 THEN 0
         ELSE fighter_1_sig_strike_landed / nullif(fighter_1_sig_strike_attempts, 0)
    END AS fighter_1_sig_strike_percent,
    fighter_1_strike_landed, fighter_1_strike_attempts, fighter_1_td_landed, fighter_1_td_attempts,
    CASE WHEN fighter_1_td_landed = 0 AND fighter_1_td_attempts = 0 THEN 0
         ELSE fighter_1_td_landed / nullif(fighter_1_td_attempts, 0)
    END AS fighter_1_td_percent,
    fighter_1_sub_attempts, fighter_1_pass, fighter_1_rev,
    fighter_2_fighter, fighter_2_kd, fighter_2_sig_strike_landed, fighter_2_sig_strike_attempts,
    CASE WHEN fighter_2_sig_strike_landed = 0 AND fighter_2_sig_strike_attempts = 0 THEN 0
         ELSE fighter_2_sig_strike_landed / nullif(fighter_2_sig_strike_attempts, 0)
    END AS fighter_2_sig_strike_percent,
    fighter_2_strike_landed, fighter_2_strike_attempts, fighter_2_td_landed, fighter_2_td_attempts,
    CASE WHEN fighter_2_td_landed = 0 AND fighter_2_td_attempts = 0 THEN 0
         ELSE fighter_2_td_landed / nullif(fighter_2_td_attempts, 0)
    END AS fighter_2_td_percent,
    fighter_2_sub_attempts, fighter_2_pass, fighter_2_rev,
    regexp_extract(split_part(finish_method, '-', 1), '(?s)^[\s\pZ]*(.*?)[\s\pZ]*$', 1) AS finish_method,
    round_finished,
    finish_time,
    coalesce(TRY_CAST(regexp_extract(time_format, '\d') AS INTEGER), round_finished) AS rounds,
    coalesce(referee, 'Missing') AS referee,
    fighter_1_res,
    fighter_2_res,
    titles.division AS weight_class
FROM dated
JOIN {{normalize_division}} AS titles ON titles.title IS NOT DISTINCT FROM dated.weight_class
