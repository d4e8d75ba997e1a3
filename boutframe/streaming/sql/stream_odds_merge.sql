SELECT DISTINCT card, fighter_a, fighter_a_odds, fighter_b, fighter_b_odds FROM odds_raw
