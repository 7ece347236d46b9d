-- uses: counted_sides
SELECT
    counted_sides.*,
    runs_scored AS runs_scored_team,
    hits AS hits_team,
    home_runs AS home_runs_team,
    strike_outs AS strike_outs_team,
    base_on_balls AS base_on_balls_team
FROM counted_sides
JOIN team_box_scores USING (data_date, game_pk, team_id)
