-- uses: feed_records
SELECT entity, data_date, count(*) AS n_records, count(DISTINCT player_id) AS n_players,
    count(DISTINCT team_id) AS n_teams, count(DISTINCT game_pk) AS n_games
FROM feed_records
GROUP BY entity, data_date
