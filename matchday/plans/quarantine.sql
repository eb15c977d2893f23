-- Rows of each raw table by what is wrong with them; of rows with equal keys one is clean.
WITH clubs AS (
    SELECT 'raw_clubs' AS table_name, CASE WHEN club_id IS NULL THEN 'missing' END AS fault, club_id::VARCHAR AS id FROM raw_clubs
), competitions AS (
    SELECT 'raw_competitions' AS table_name, CASE WHEN competition_id IS NULL THEN 'missing' END AS fault, competition_id AS id FROM raw_competitions
), good_clubs AS (SELECT club_id FROM raw_clubs WHERE club_id IS NOT NULL
), good_competitions AS (SELECT competition_id FROM raw_competitions WHERE competition_id IS NOT NULL
), players AS (
    SELECT 'raw_players' AS table_name, player_id, CASE
        WHEN player_id IS NULL OR current_club_id IS NULL THEN 'missing'
        WHEN position NOT IN ('Attack', 'Defender', 'Goalkeeper', 'Midfield', 'Missing') OR foot NOT IN ('Unknown', 'both', 'left', 'right') THEN 'value'
        WHEN current_club_id NOT IN (FROM good_clubs) THEN 'orphan' END AS fault
    FROM raw_players
), good_players AS (SELECT player_id FROM players WHERE fault IS NULL
), judged AS (
    SELECT table_name, fault, id FROM clubs
    UNION ALL SELECT table_name, fault, id FROM competitions
    UNION ALL SELECT table_name, fault, player_id::VARCHAR FROM players
    UNION ALL SELECT 'raw_games', CASE WHEN game_id IS NULL THEN 'missing'
        WHEN home_club_id NOT IN (FROM good_clubs) OR away_club_id NOT IN (FROM good_clubs)
          OR competition_id NOT IN (FROM good_competitions) THEN 'orphan' END, game_id::VARCHAR FROM raw_games
    UNION ALL SELECT 'raw_appearances', CASE WHEN appearance_id IS NULL OR player_club_id IS NULL THEN 'missing'
        WHEN player_id NOT IN (FROM good_players) OR player_club_id NOT IN (FROM good_clubs)
          OR competition_id NOT IN (FROM good_competitions) THEN 'orphan' END, appearance_id FROM raw_appearances
    UNION ALL SELECT 'raw_transfers', CASE WHEN player_id IS NULL THEN 'missing'
        WHEN player_id NOT IN (FROM good_players) THEN 'orphan' END, concat_ws('|', player_id, coalesce(transfer_date::VARCHAR, '-'), coalesce(to_club_id::VARCHAR, '-')) FROM raw_transfers
    UNION ALL SELECT 'raw_player_valuations', CASE WHEN player_id IS NULL OR current_club_id IS NULL THEN 'missing'
        WHEN player_id NOT IN (FROM good_players) OR current_club_id NOT IN (FROM good_clubs) THEN 'orphan' END,
        concat_ws('|', player_id, coalesce(date::VARCHAR, '-')) FROM raw_player_valuations
), ranked AS (
    SELECT table_name, fault, row_number() OVER (PARTITION BY table_name, fault, id) AS copy FROM judged
)
SELECT table_name, coalesce(fault, CASE WHEN copy = 1 THEN 'clean' ELSE 'repeated' END) AS outcome, count(*) AS row_count
FROM ranked GROUP BY ALL
