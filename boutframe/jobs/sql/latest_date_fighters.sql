SELECT
    fighter, fight_date, count(*) AS appearances,
    'https://odds.example/search?query='
        || replace(trim(regexp_replace(fighter, '[\s\pZ]+', ' ', 'g')), ' ', '+') AS search_url
FROM fighter_fights
WHERE fighter IS NOT NULL AND fight_date = (SELECT max(fight_date) FROM fighter_fights)
GROUP BY fighter, fight_date
