WITH bouts AS (
    SELECT
        row_id, fights, time_format, round_finished, finish_time,
        string_split(nullif(regexp_extract(time_format, '\(([0-9]{1,2}(-[0-9]{1,2})*)\)\z', 1), ''), '-') AS minutes
    FROM fights_raw
), judged AS (
    SELECT *, 'ValueError: ' || CASE
        WHEN time_format IS NULL THEN 'no time format'
        WHEN (round_finished BETWEEN 1 AND len(minutes)) IS NOT TRUE THEN 'the last round is not in the schedule'
        WHEN regexp_full_match(finish_time, '[0-9]{1,2}:[0-5][0-9](:00)?') IS NOT TRUE THEN 'the finish time is no clock'
    END AS error
    FROM bouts
    WHERE minutes IS NOT NULL OR time_format IS NULL
), rounds AS (
    SELECT *, unnest(CASE WHEN error IS NULL THEN generate_series(1, round_finished) ELSE [NULL] END)::INT AS round_no
    FROM judged
)
SELECT
    row_id, fights, round_no,
    CASE WHEN round_no = round_finished
        THEN 60 * split_part(finish_time, ':', 1)::INT + split_part(finish_time, ':', 2)::INT
        ELSE 60 * minutes[round_no]::INT
    END AS seconds_fought,
    error IS NOT NULL AS failed,
    error
FROM rounds
