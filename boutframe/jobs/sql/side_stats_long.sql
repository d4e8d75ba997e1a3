WITH sides AS (
    SELECT row_id, 1 AS side, COLUMNS('fighter_1_(.*)') AS "\1" FROM fights_raw
    UNION ALL
    SELECT row_id, 2 AS side, COLUMNS('fighter_2_(.*)') AS "\1" FROM fights_raw
),
counts AS (
    SELECT * FROM sides UNPIVOT INCLUDE NULLS (stat_value FOR stat IN (
        kd, sig_strike_landed, sig_strike_attempts, strike_landed, strike_attempts,
        td_landed, td_attempts, sub_attempts, pass, rev
    ))
)
SELECT own.row_id, own.side, own.stat, own.fighter, own.stat_value, other.stat_value AS opponent_value
FROM counts AS own
JOIN counts AS other ON own.row_id = other.row_id AND own.stat = other.stat AND own.side <> other.side
