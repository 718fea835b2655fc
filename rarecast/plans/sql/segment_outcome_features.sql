-- segment_outcome_features: reference statement over the tables registered as views.
WITH valid AS (
  SELECT * FROM game_frames
  WHERE event_time <= 0 AND ball_pos_z >= 0 AND NOT isnan(event_time) AND NOT isnan(ball_pos_z)
    AND (p0_boost IS NULL OR isnan(p0_boost) OR p0_boost BETWEEN 0 AND 100)
    AND (p1_boost IS NULL OR isnan(p1_boost) OR p1_boost BETWEEN 0 AND 100)
    AND (p2_boost IS NULL OR isnan(p2_boost) OR p2_boost BETWEEN 0 AND 100)
    AND (p3_boost IS NULL OR isnan(p3_boost) OR p3_boost BETWEEN 0 AND 100)
    AND (p4_boost IS NULL OR isnan(p4_boost) OR p4_boost BETWEEN 0 AND 100)
    AND (p5_boost IS NULL OR isnan(p5_boost) OR p5_boost BETWEEN 0 AND 100)
    AND team_A_scoring_within_10sec IN (0, 1) AND team_B_scoring_within_10sec IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY arrived_at) = 1
),
touches AS (
  SELECT DISTINCT touch_id, match_id, event_id, slot, touched_at, CASE WHEN slot <= 2 THEN 'A' ELSE 'B' END AS team
  FROM ball_touches WHERE slot BETWEEN 0 AND 5
),
holders AS (
  SELECT f.frame_id, arg_max(t.team, (t.touched_at, t.touch_id)) AS holder
  FROM valid f JOIN touches t
    ON t.match_id = f.match_id AND t.event_id = f.event_id AND t.touched_at <= f.frame_ts
  GROUP BY f.frame_id
),
segments AS (
  SELECT match_id, event_id, count(*) AS frames, -min(event_time) AS length_seconds,
         CASE WHEN bool_or(team_scoring_next = 0) AND NOT coalesce(bool_or(team_scoring_next = 1), false) THEN 'A'
              WHEN bool_or(team_scoring_next = 1) AND NOT coalesce(bool_or(team_scoring_next = 0), false) THEN 'B'
         END AS scoring_team,
         min(frame_ts) FILTER (event_time >= -10) AS last_10s_ts,
         count(*) FILTER (holder = 'A' AND ball_pos_y > 0 AND NOT isnan(ball_pos_y)) AS attacks_a,
         count(*) FILTER (holder = 'B' AND ball_pos_y < 0) AS attacks_b
  FROM valid LEFT JOIN holders USING (frame_id)
  GROUP BY match_id, event_id
)
SELECT match_id, event_id, frames, length_seconds, scoring_team, last_10s_ts,
       CASE scoring_team WHEN 'A' THEN attacks_a WHEN 'B' THEN attacks_b END / frames AS attack_share
FROM segments
