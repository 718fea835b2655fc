-- accuracy: reference statement over the tables registered as views.
WITH raw AS (
  SELECT * FROM game_frames
  QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY arrived_at) = 1
),
frames AS (
  SELECT frame_id,
         match_id,
         event_id,
         CASE WHEN isnan(event_time) THEN NULL ELSE event_time END AS event_time,
         frame_ts,
         arrived_at,
         source_file,
         CASE WHEN isnan(ball_pos_x) THEN NULL ELSE ball_pos_x END AS ball_pos_x,
         CASE WHEN isnan(ball_pos_y) THEN NULL ELSE ball_pos_y END AS ball_pos_y,
         CASE WHEN isnan(ball_pos_z) THEN NULL ELSE ball_pos_z END AS ball_pos_z,
         CASE WHEN isnan(ball_vel_x) THEN NULL ELSE ball_vel_x END AS ball_vel_x,
         CASE WHEN isnan(ball_vel_y) THEN NULL ELSE ball_vel_y END AS ball_vel_y,
         CASE WHEN isnan(ball_vel_z) THEN NULL ELSE ball_vel_z END AS ball_vel_z,
         CASE WHEN isnan(p0_pos_x) THEN NULL ELSE p0_pos_x END AS p0_pos_x,
         CASE WHEN isnan(p0_pos_y) THEN NULL ELSE p0_pos_y END AS p0_pos_y,
         CASE WHEN isnan(p0_pos_z) THEN NULL ELSE p0_pos_z END AS p0_pos_z,
         CASE WHEN isnan(p0_vel_x) THEN NULL ELSE p0_vel_x END AS p0_vel_x,
         CASE WHEN isnan(p0_vel_y) THEN NULL ELSE p0_vel_y END AS p0_vel_y,
         CASE WHEN isnan(p0_vel_z) THEN NULL ELSE p0_vel_z END AS p0_vel_z,
         CASE WHEN isnan(p0_boost) THEN NULL ELSE p0_boost END AS p0_boost,
         CASE WHEN isnan(p1_pos_x) THEN NULL ELSE p1_pos_x END AS p1_pos_x,
         CASE WHEN isnan(p1_pos_y) THEN NULL ELSE p1_pos_y END AS p1_pos_y,
         CASE WHEN isnan(p1_pos_z) THEN NULL ELSE p1_pos_z END AS p1_pos_z,
         CASE WHEN isnan(p1_vel_x) THEN NULL ELSE p1_vel_x END AS p1_vel_x,
         CASE WHEN isnan(p1_vel_y) THEN NULL ELSE p1_vel_y END AS p1_vel_y,
         CASE WHEN isnan(p1_vel_z) THEN NULL ELSE p1_vel_z END AS p1_vel_z,
         CASE WHEN isnan(p1_boost) THEN NULL ELSE p1_boost END AS p1_boost,
         CASE WHEN isnan(p2_pos_x) THEN NULL ELSE p2_pos_x END AS p2_pos_x,
         CASE WHEN isnan(p2_pos_y) THEN NULL ELSE p2_pos_y END AS p2_pos_y,
         CASE WHEN isnan(p2_pos_z) THEN NULL ELSE p2_pos_z END AS p2_pos_z,
         CASE WHEN isnan(p2_vel_x) THEN NULL ELSE p2_vel_x END AS p2_vel_x,
         CASE WHEN isnan(p2_vel_y) THEN NULL ELSE p2_vel_y END AS p2_vel_y,
         CASE WHEN isnan(p2_vel_z) THEN NULL ELSE p2_vel_z END AS p2_vel_z,
         CASE WHEN isnan(p2_boost) THEN NULL ELSE p2_boost END AS p2_boost,
         CASE WHEN isnan(p3_pos_x) THEN NULL ELSE p3_pos_x END AS p3_pos_x,
         CASE WHEN isnan(p3_pos_y) THEN NULL ELSE p3_pos_y END AS p3_pos_y,
         CASE WHEN isnan(p3_pos_z) THEN NULL ELSE p3_pos_z END AS p3_pos_z,
         CASE WHEN isnan(p3_vel_x) THEN NULL ELSE p3_vel_x END AS p3_vel_x,
         CASE WHEN isnan(p3_vel_y) THEN NULL ELSE p3_vel_y END AS p3_vel_y,
         CASE WHEN isnan(p3_vel_z) THEN NULL ELSE p3_vel_z END AS p3_vel_z,
         CASE WHEN isnan(p3_boost) THEN NULL ELSE p3_boost END AS p3_boost,
         CASE WHEN isnan(p4_pos_x) THEN NULL ELSE p4_pos_x END AS p4_pos_x,
         CASE WHEN isnan(p4_pos_y) THEN NULL ELSE p4_pos_y END AS p4_pos_y,
         CASE WHEN isnan(p4_pos_z) THEN NULL ELSE p4_pos_z END AS p4_pos_z,
         CASE WHEN isnan(p4_vel_x) THEN NULL ELSE p4_vel_x END AS p4_vel_x,
         CASE WHEN isnan(p4_vel_y) THEN NULL ELSE p4_vel_y END AS p4_vel_y,
         CASE WHEN isnan(p4_vel_z) THEN NULL ELSE p4_vel_z END AS p4_vel_z,
         CASE WHEN isnan(p4_boost) THEN NULL ELSE p4_boost END AS p4_boost,
         CASE WHEN isnan(p5_pos_x) THEN NULL ELSE p5_pos_x END AS p5_pos_x,
         CASE WHEN isnan(p5_pos_y) THEN NULL ELSE p5_pos_y END AS p5_pos_y,
         CASE WHEN isnan(p5_pos_z) THEN NULL ELSE p5_pos_z END AS p5_pos_z,
         CASE WHEN isnan(p5_vel_x) THEN NULL ELSE p5_vel_x END AS p5_vel_x,
         CASE WHEN isnan(p5_vel_y) THEN NULL ELSE p5_vel_y END AS p5_vel_y,
         CASE WHEN isnan(p5_vel_z) THEN NULL ELSE p5_vel_z END AS p5_vel_z,
         CASE WHEN isnan(p5_boost) THEN NULL ELSE p5_boost END AS p5_boost,
         CASE WHEN isnan(boost0_timer) THEN NULL ELSE boost0_timer END AS boost0_timer,
         CASE WHEN isnan(boost1_timer) THEN NULL ELSE boost1_timer END AS boost1_timer,
         CASE WHEN isnan(boost2_timer) THEN NULL ELSE boost2_timer END AS boost2_timer,
         CASE WHEN isnan(boost3_timer) THEN NULL ELSE boost3_timer END AS boost3_timer,
         CASE WHEN isnan(boost4_timer) THEN NULL ELSE boost4_timer END AS boost4_timer,
         CASE WHEN isnan(boost5_timer) THEN NULL ELSE boost5_timer END AS boost5_timer,
         player_scoring_next,
         team_scoring_next,
         team_A_scoring_within_10sec,
         team_B_scoring_within_10sec
  FROM raw
),
valid AS (
  SELECT * FROM frames
  WHERE coalesce(event_time <= 0, false) AND coalesce(ball_pos_z >= 0, false)
    AND (p0_boost IS NULL OR p0_boost BETWEEN 0 AND 100) AND (p1_boost IS NULL OR p1_boost BETWEEN 0 AND 100) AND (p2_boost IS NULL OR p2_boost BETWEEN 0 AND 100) AND (p3_boost IS NULL OR p3_boost BETWEEN 0 AND 100) AND (p4_boost IS NULL OR p4_boost BETWEEN 0 AND 100) AND (p5_boost IS NULL OR p5_boost BETWEEN 0 AND 100)
    AND coalesce(team_A_scoring_within_10sec IN (0, 1), false) AND coalesce(team_B_scoring_within_10sec IN (0, 1), false)
),
stand AS (SELECT frame_id, team_A_scoring_within_10sec::INT AS label, ball_pos_y AS score, (ball_pos_y > 60)::INT AS prediction FROM valid)
SELECT count(*) AS frames, avg((label = prediction)::DOUBLE) AS accuracy FROM stand
