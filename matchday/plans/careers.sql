-- What each transfer brought.
WITH latest AS (
  SELECT player_id, appearance_id, max(date) AS day, coalesce(max(goals), 0) AS goals, coalesce(max(minutes_played), 0) AS minutes
  FROM (SELECT *, rank() OVER (PARTITION BY player_id, appearance_id ORDER BY loaded_timestamp DESC) AS age
        FROM raw_appearances WHERE appearance_id IS NOT NULL)
  WHERE age = 1 GROUP BY ALL HAVING max(date) IS NOT NULL),
moved AS (
  SELECT player_id, transfer_date, sum(transfer_fee) AS total_fee
  FROM (SELECT DISTINCT * EXCLUDE (loaded_timestamp, source_file) FROM raw_transfers WHERE transfer_date IS NOT NULL)
  GROUP BY ALL),
valued AS (
  SELECT player_id, date AS day, max(market_value_in_eur) AS value
  FROM raw_player_valuations GROUP BY ALL HAVING max(market_value_in_eur) IS NOT NULL),
counted AS (
  SELECT m.player_id, m.transfer_date, any_value(m.total_fee) AS total_fee,
    count(l.day) FILTER (l.day < transfer_date) AS appearances_before, count(l.day) FILTER (l.day >= transfer_date) AS appearances_after,
    coalesce(sum(l.goals) FILTER (l.day < transfer_date), 0) AS goals_before, coalesce(sum(l.goals) FILTER (l.day >= transfer_date), 0) AS goals_after,
    coalesce(sum(l.minutes) FILTER (l.day < transfer_date), 0) AS minutes_before, coalesce(sum(l.minutes) FILTER (l.day >= transfer_date), 0) AS minutes_after
  FROM moved m LEFT JOIN latest l ON l.player_id = m.player_id AND l.day BETWEEN transfer_date - 365 AND transfer_date + 364
  GROUP BY m.player_id, m.transfer_date),
worth AS (
  SELECT m.player_id, m.transfer_date, max_by(v.value, v.day) FILTER (v.day < transfer_date) AS value_before,
    max_by(v.value, v.day) FILTER (v.day >= transfer_date) AS value_after
  FROM moved m JOIN valued v ON v.player_id = m.player_id AND v.day <= transfer_date + 364 GROUP BY ALL)
SELECT c.*, value_before, value_after, value_after - value_before AS value_change
FROM counted c LEFT JOIN worth w ON w.player_id = c.player_id AND w.transfer_date = c.transfer_date
-- next query
-- Clubs of each player with validity dates.
WITH daily AS (
  SELECT player_id, date, min(current_club_id) AS club_id FROM raw_player_valuations WHERE current_club_id IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date) - row_number() OVER (PARTITION BY player_id, club_id ORDER BY date) AS island FROM daily),
spells AS (SELECT player_id, club_id, min(date) AS valid_from FROM numbered GROUP BY player_id, club_id, island),
ordered AS (
  SELECT *, row_number() OVER w AS spell_number, lead(valid_from) OVER w AS next_from FROM spells WINDOW w AS (PARTITION BY player_id ORDER BY valid_from))
SELECT player_id, spell_number, club_id, name AS club_name, valid_from, next_from - 1 AS valid_to, next_from IS NULL AS is_current
FROM ordered LEFT JOIN raw_clubs USING (club_id)
-- next query
-- Scoring rates ranked within position and season.
WITH latest AS (
  SELECT player_id, appearance_id, max(game_id) AS game_id, max(goals) AS goals, max(assists) AS assists, max(minutes_played) AS minutes
  FROM (SELECT *, rank() OVER (PARTITION BY player_id, appearance_id ORDER BY loaded_timestamp DESC) AS age
        FROM raw_appearances WHERE appearance_id IS NOT NULL)
  WHERE age = 1 GROUP BY ALL),
seasons AS (
  SELECT player_id, season, coalesce(sum(goals), 0) AS goals, coalesce(sum(assists), 0) AS assists, sum(minutes)::BIGINT AS minutes
  FROM latest JOIN raw_games USING (game_id) WHERE season IS NOT NULL GROUP BY ALL HAVING sum(minutes) >= 270),
positions AS (
  SELECT DISTINCT player_id, upper(position[1]) || lower(position[2:]) AS position FROM raw_players
  WHERE lower(position) IN ('attack', 'defender', 'goalkeeper', 'midfield')),
rates AS (
  SELECT player_id, season, position, minutes, (goals * 90)::DOUBLE / minutes AS goals_per_90, (assists * 90)::DOUBLE / minutes AS assists_per_90
  FROM seasons JOIN positions USING (player_id))
SELECT *, 100 * cume_dist() OVER (PARTITION BY season, position ORDER BY goals_per_90) AS goals_percentile,
  100 * cume_dist() OVER (PARTITION BY season, position ORDER BY assists_per_90) AS assists_percentile
FROM rates
