-- uses: current_entries, current_at_bats
WITH keyed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(game -> '$.gamePk', '-?[0-9]+|"[0-9]+"') THEN try_cast(game ->> '$.gamePk' AS BIGINT) END
            AS game_pk
    )
    FROM current_entries
)
SELECT
    league_id,
    request_date,
    game_pk,
    coalesce(date, 'N/A') AS date,
    coalesce(game ->> '$.season', 'N/A') AS season,
    coalesce(game ->> '$.teams.home.team.name', 'N/A') AS home_team_name,
    coalesce(game ->> '$.teams.away.team.name', 'N/A') AS away_team_name,
    home_score,
    away_score,
    coalesce(game ->> '$.venue.name', 'N/A') AS venue_name,
    coalesce(game ->> '$.status.abstractGameState', 'N/A') AS game_state,
    coalesce(game ->> '$.linescore.currentInningOrdinal', 'N/A') AS current_inning,
    coalesce(game ->> '$.officialDate', 'N/A') AS official_date,
    coalesce(game ->> '$.gameType', 'N/A') AS game_type,
    coalesce(game ->> '$.doubleHeader', 'N/A') AS double_header,
    coalesce(game ->> '$.gamedayType', 'N/A') AS gameday_type,
    coalesce(game ->> '$.tiebreaker', 'N/A') AS tiebreaker,
    try_cast(regexp_extract(game -> '$.gameNumber', '^-?[0-9]+$') AS BIGINT) AS game_number,
    coalesce(game ->> '$.seasonDisplay', 'N/A') AS season_display,
    coalesce(game ->> '$.dayNight', 'N/A') AS day_night,
    try_cast(regexp_extract(game -> '$.scheduledInnings', '^-?[0-9]+$') AS BIGINT) AS scheduled_innings,
    try_cast(regexp_extract(game -> '$.teams.home.leagueRecord.wins', '^-?[0-9]+$') AS BIGINT) AS home_team_wins,
    try_cast(regexp_extract(game -> '$.teams.home.leagueRecord.losses', '^-?[0-9]+$') AS BIGINT) AS home_team_losses,
    try_cast(regexp_extract(game -> '$.teams.away.leagueRecord.wins', '^-?[0-9]+$') AS BIGINT) AS away_team_wins,
    try_cast(regexp_extract(game -> '$.teams.away.leagueRecord.losses', '^-?[0-9]+$') AS BIGINT) AS away_team_losses,
    try_cast(regexp_extract(game -> '$.venue.id', '^-?[0-9]+$') AS BIGINT) AS venue_id,
    try_cast(regexp_extract(game -> '$.teams.home.team.id', '^-?[0-9]+$') AS BIGINT) AS home_team_id,
    try_cast(regexp_extract(game -> '$.teams.away.team.id', '^-?[0-9]+$') AS BIGINT) AS away_team_id,
    home_team_win_probability,
    away_team_win_probability,
    home_team_win_probability_added,
    hwp,
    awp,
    at_bat_index
FROM keyed
FULL JOIN current_at_bats USING (league_id, request_date, game_pk)
WHERE year(request_date) >= 2002
