WITH bouts AS (
    SELECT referee, weight_class,
        CASE WHEN finish_method IN ('KO/TKO', 'TKO', 'Submission') THEN 1 ELSE 0 END AS stoppage
    FROM {{clean_fights}}
    WHERE row_id IN (SELECT max(row_id) FROM fights_raw GROUP BY fights)
)
SELECT
    referee, count(*) AS bouts, CAST(sum(stoppage) AS BIGINT) AS stoppages, sum(rate) AS expected_stoppages,
    sum(stoppage) / nullif(sum(rate), 0) AS stoppage_ratio
FROM (SELECT *, avg(stoppage) OVER (PARTITION BY weight_class) AS rate FROM bouts)
GROUP BY referee
