-- frame_possession_features: reference statement over the tables registered as views.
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
seen AS (
  SELECT f.frame_id, f.frame_ts, t.* EXCLUDE (match_id, event_id)
  FROM valid f LEFT JOIN touches t
    ON t.match_id = f.match_id AND t.event_id = f.event_id AND t.touched_at <= f.frame_ts
)
SELECT frame_id,
       arg_max(slot, (touched_at, touch_id)) AS holder_slot,
       arg_max(team, (touched_at, touch_id)) AS holder_team,
       (epoch_us(any_value(frame_ts)) - epoch_us(max(touched_at))) / 1e6 AS seconds_since_touch,
       count(*) FILTER (team = 'A' AND touched_at > frame_ts - INTERVAL 10 SECOND) AS touches_A,
       count(*) FILTER (team = 'B' AND touched_at > frame_ts - INTERVAL 10 SECOND) AS touches_B
FROM seen GROUP BY frame_id
