-- match_box_score: reference statement over the tables registered as views.
WITH numbers AS (
  SELECT DISTINCT ON (frame_id) frame_id, match_id, event_id, player_scoring_next,
         team_A_scoring_within_10sec AS label_a, team_B_scoring_within_10sec AS label_b,
         CASE WHEN NOT isnan(COLUMNS('^(event_time|ball_pos_.|p._pos_.|p._boost)$')) THEN COLUMNS('^(event_time|ball_pos_.|p._pos_.|p._boost)$') END AS '\0'
  FROM game_frames
),
valid AS (
  SELECT * FROM numbers
  WHERE event_time <= 0 AND ball_pos_z >= 0 AND label_a IN (0, 1) AND label_b IN (0, 1)
    AND coalesce(least(p0_boost, p1_boost, p2_boost, p3_boost, p4_boost, p5_boost), 0) >= 0
    AND coalesce(greatest(p0_boost, p1_boost, p2_boost, p3_boost, p4_boost, p5_boost), 0) <= 100
),
players AS (
  SELECT match_id, ball_pos_x AS bx, ball_pos_y AS by_, ball_pos_z AS bz, unnest([
    {slot: 0, boost: p0_boost, x: p0_pos_x, y: p0_pos_y, z: p0_pos_z},
    {slot: 1, boost: p1_boost, x: p1_pos_x, y: p1_pos_y, z: p1_pos_z},
    {slot: 2, boost: p2_boost, x: p2_pos_x, y: p2_pos_y, z: p2_pos_z},
    {slot: 3, boost: p3_boost, x: p3_pos_x, y: p3_pos_y, z: p3_pos_z},
    {slot: 4, boost: p4_boost, x: p4_pos_x, y: p4_pos_y, z: p4_pos_z},
    {slot: 5, boost: p5_boost, x: p5_pos_x, y: p5_pos_y, z: p5_pos_z}], recursive := true)
  FROM valid
),
means AS (
  SELECT match_id, slot, avg(boost) AS mean_boost,
         avg(sqrt((bx - x) ** 2 + (by_ - y) ** 2 + (bz - z) ** 2)) AS mean_ball_distance
  FROM players GROUP BY ALL
),
touches AS (SELECT DISTINCT ON (touch_id) * FROM ball_touches WHERE slot BETWEEN 0 AND 5),
goals AS (
  SELECT DISTINCT match_id, event_id, player_scoring_next AS slot
  FROM valid WHERE player_scoring_next BETWEEN 0 AND 5 AND event_id IS NOT NULL
),
passes AS (
  SELECT g.match_id, g.slot AS scorer, t.slot
  FROM goals g JOIN touches t ON t.match_id = g.match_id AND t.event_id = g.event_id AND t.slot <> g.slot
  QUALIFY row_number() OVER (PARTITION BY g.match_id, g.event_id, g.slot ORDER BY t.touched_at DESC, t.touch_id DESC) = 1
),
roster AS (SELECT DISTINCT ON (match_id, slot) match_id, slot, player_handle FROM match_players)
SELECT m.match_id, m.slot, CASE WHEN m.slot < 3 THEN 'A' ELSE 'B' END AS team, r.player_handle,
       (SELECT count(*) FROM goals g WHERE g.match_id = m.match_id AND g.slot = m.slot) AS goals,
       (SELECT count(*) FROM passes p WHERE p.match_id = m.match_id AND p.slot = m.slot AND (p.scorer < 3) = (m.slot < 3)) AS assists,
       (SELECT count(*) FROM touches t WHERE t.match_id = m.match_id AND t.slot = m.slot) AS touches,
       m.mean_boost, m.mean_ball_distance
FROM means m LEFT JOIN roster r USING (match_id, slot)
