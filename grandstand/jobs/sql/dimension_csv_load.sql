SELECT * REPLACE (
    nullif(player_name, '') AS player_name,
    nullif(birth_city, '') AS birth_city,
    nullif(birth_state_province, '') AS birth_state_province,
    nullif(birth_country, '') AS birth_country,
    nullif(primary_position_name, '') AS primary_position_name
)
FROM players
