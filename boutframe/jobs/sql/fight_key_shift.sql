WITH bouts AS (
    SELECT row_id, fights, fight_date, fight_pk, batch_id < max(batch_id) OVER () AS is_old
    FROM {{clean_fights}} AS cleaned JOIN fights_raw USING (row_id)
)
SELECT
    row_id, fights, fight_date,
    CASE WHEN is_old THEN row_number() OVER (PARTITION BY is_old ORDER BY fight_pk) END AS old_pk,
    fight_pk AS new_pk,
    fight_pk - old_pk AS key_shift
FROM bouts
