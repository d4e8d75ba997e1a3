WITH titles AS (
    SELECT
        weight_class AS title,
        count(*) AS bouts,
        CASE WHEN contains(weight_class, 'Women') THEN 'Women_' ELSE 'Men_' END AS prefix,
        coalesce(nullif(regexp_extract(weight_class, '[\pL\pM\p{Nd}_]+weight'), ''), 'Catchweight') AS weight,
        regexp_extract(weight_class, '(?s)^(.*?)[\pL\pM\p{Nd}_]+weight', 1) AS lead_in
    FROM fights_raw
    GROUP BY weight_class
)
SELECT
    title,
    bouts,
    prefix || weight AS division,
    prefix || CASE WHEN weight = 'Heavyweight' AND ends_with(lead_in, 'Light ') THEN 'Light Heavyweight'
                   ELSE weight END AS fine_division
FROM titles
