WITH bouts AS (
    SELECT a.weight_class, CAST(year(a.fight_date) AS INTEGER) AS season, a.finish_method,
        a.sig_strike_attempts + b.sig_strike_attempts AS sig_attempts,
        a.td_attempts + b.td_attempts AS td_attempts
    FROM fighter_fights AS a JOIN fighter_fights AS b ON a.fight_pk = b.fight_pk AND a.side = 1 AND b.side = 2
)
SELECT
    CASE grouping(weight_class, season)
        WHEN 0 THEN 'division_season' WHEN 1 THEN 'division' WHEN 2 THEN 'season' ELSE 'all'
    END AS grain,
    weight_class, season, count(*) AS bouts,
    count(*) FILTER (finish_method IN ('KO/TKO', 'TKO')) / count(*) AS ko_share,
    count(*) FILTER (finish_method = 'Submission') / count(*) AS submission_share,
    count(*) FILTER (finish_method = 'Decision') / count(*) AS decision_share,
    avg(sig_attempts) AS mean_sig_attempts,
    avg(td_attempts) AS mean_td_attempts
FROM bouts
GROUP BY CUBE (weight_class, season)
HAVING count(*) > 0
