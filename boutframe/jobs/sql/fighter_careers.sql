WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(finish_time, '\d+:[0-5]?\d(:00)?')
             THEN 300 * (round_finished - 1)
                + 60 * TRY_CAST(split_part(finish_time, ':', 1) AS BIGINT)
                + TRY_CAST(split_part(finish_time, ':', 2) AS BIGINT)
        END AS seconds
    FROM fighter_fights WHERE fighter IS NOT NULL
)
SELECT
    fighter,
    count(*) AS bouts,
    count(*) FILTER (res = 'W') AS wins,
    count(*) FILTER (res = 'L') AS losses,
    count(*) FILTER (res = 'D') AS draws,
    min(fight_date) AS first_date,
    max(fight_date) AS last_date,
    CAST(coalesce(sum(seconds), 0) AS BIGINT) AS fight_seconds,
    60 * sum(sig_strike_landed) FILTER (seconds IS NOT NULL)
        / nullif(sum(seconds) FILTER (sig_strike_landed IS NOT NULL), 0) AS sig_landed_per_min,
    60 * sum(sig_strikes_received) FILTER (seconds IS NOT NULL)
        / nullif(sum(seconds) FILTER (sig_strikes_received IS NOT NULL), 0) AS sig_received_per_min,
    sum(sig_strike_landed) FILTER (sig_strike_attempts IS NOT NULL)
        / nullif(sum(sig_strike_attempts) FILTER (sig_strike_landed IS NOT NULL), 0) AS sig_accuracy,
    sum(tds_defended) FILTER (tds_received IS NOT NULL)
        / nullif(sum(tds_defended + tds_received), 0) AS td_defence
FROM timed
GROUP BY fighter
