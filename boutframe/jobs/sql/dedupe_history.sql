SELECT
    max(row_id) AS row_id,
    arg_max(batch_id, row_id) AS batch_id,
    * EXCLUDE (row_id, batch_id),
    count(*) AS copies
FROM fights_raw
GROUP BY ALL
