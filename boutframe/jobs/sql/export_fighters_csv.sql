SELECT
    row_number() OVER (ORDER BY fight_pk DESC, side) AS record_no,
    fight_date,
    * EXCLUDE (side, fight_date) REPLACE (
        nullif(nullif(fighter, ''), 'NA') AS fighter,
        nullif(nullif(finish_method, ''), 'NA') AS finish_method,
        nullif(nullif(finish_time, ''), 'NA') AS finish_time,
        nullif(nullif(res, ''), 'NA') AS res,
        nullif(nullif(weight_class, ''), 'NA') AS weight_class
    )
FROM fighter_fights
