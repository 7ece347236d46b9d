SELECT
    data_date,
    team_id,
    division_rank AS division_rank_team,
    league_rank AS league_rank_team,
    wild_card_rank AS wild_card_rank_team,
    CASE WHEN NOT isnan(pct) THEN pct END AS win_pct_team,
    CASE WHEN regexp_full_match(streak_code, 'W[0-9]+') THEN streak_code[2:]::DOUBLE END AS win_streak_team,
    CASE WHEN regexp_full_match(streak_code, 'L[0-9]+') THEN streak_code[2:]::DOUBLE END AS loss_streak_team
FROM standings
JOIN seasons ON season_year = year(data_date)
WHERE data_date BETWEEN regular_season_start_date AND post_season_end_date
