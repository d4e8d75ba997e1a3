WITH listings AS (
    SELECT *, string_split(card, ' ') AS tokens,
        regexp_extract(regexp_replace(COLUMNS('(.*)_odds'), '\+', ''), '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1)
            AS "\1_digits"
    FROM odds_raw WHERE card <> 'Future Events'
)
SELECT
    CASE WHEN len(tokens) > 3 THEN array_to_string(tokens[:-4], ' ') END AS card,
    fighter_a,
    TRY_CAST(fighter_a_digits AS INTEGER) AS fighter_a_odds,
    fighter_b,
    TRY_CAST(fighter_b_digits AS INTEGER) AS fighter_b_odds,
    CAST(try_strptime(
        regexp_extract(regexp_replace(array_to_string(tokens[-3:], ' '), 'th', ''), '^[A-Za-z]+ \d\d? \d{4}$'),
        ['%B %d %Y', '%b %d %Y']
    ) AS DATE) AS odds_date
FROM listings
