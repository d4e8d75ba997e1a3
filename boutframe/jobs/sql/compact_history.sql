SELECT * FROM fights_raw
