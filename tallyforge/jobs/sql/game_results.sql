SELECT game_id,
    CASE WHEN home_final_runs > away_final_runs THEN home_team_name ELSE away_team_name END AS game_winner,
    home_team_name || ' vs. ' || away_team_name AS game_title,
    home_final_runs || ':' || away_final_runs AS score_text,
    'this is a test' AS test_column
FROM games
WHERE starts_with(game_winner, 'Nat') OR game_winner IN ('Kelpwrights', 'Emberlarks')
