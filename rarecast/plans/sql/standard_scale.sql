-- standard_scale: reference statement over the tables registered as views.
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
featured AS (
  SELECT *, sqrt(ball_vel_x * ball_vel_x + ball_vel_y * ball_vel_y + ball_vel_z * ball_vel_z) AS ball_speed,
         sqrt(ball_pos_x * ball_pos_x + (ball_pos_y - 102.5e0) * (ball_pos_y - 102.5e0) + ball_pos_z * ball_pos_z) AS dist_to_goal_A,
         sqrt(ball_pos_x * ball_pos_x + (ball_pos_y + 102.5e0) * (ball_pos_y + 102.5e0) + ball_pos_z * ball_pos_z) AS dist_to_goal_B,
         (coalesce(p0_boost, 0) + coalesce(p1_boost, 0) + coalesce(p2_boost, 0)) / nullif((p0_boost IS NOT NULL)::INT + (p1_boost IS NOT NULL)::INT + (p2_boost IS NOT NULL)::INT, 0) AS team_A_avg_boost,
         (coalesce(p3_boost, 0) + coalesce(p4_boost, 0) + coalesce(p5_boost, 0)) / nullif((p3_boost IS NOT NULL)::INT + (p4_boost IS NOT NULL)::INT + (p5_boost IS NOT NULL)::INT, 0) AS team_B_avg_boost,
         (coalesce(p0_pos_y, 0) + coalesce(p1_pos_y, 0) + coalesce(p2_pos_y, 0)) / nullif((p0_pos_y IS NOT NULL)::INT + (p1_pos_y IS NOT NULL)::INT + (p2_pos_y IS NOT NULL)::INT, 0) AS team_A_avg_y,
         (coalesce(p3_pos_y, 0) + coalesce(p4_pos_y, 0) + coalesce(p5_pos_y, 0)) / nullif((p3_pos_y IS NOT NULL)::INT + (p4_pos_y IS NOT NULL)::INT + (p5_pos_y IS NOT NULL)::INT, 0) AS team_B_avg_y,
         least(sqrt((ball_pos_x - p0_pos_x) * (ball_pos_x - p0_pos_x) + (ball_pos_y - p0_pos_y) * (ball_pos_y - p0_pos_y) + (ball_pos_z - p0_pos_z) * (ball_pos_z - p0_pos_z)), sqrt((ball_pos_x - p1_pos_x) * (ball_pos_x - p1_pos_x) + (ball_pos_y - p1_pos_y) * (ball_pos_y - p1_pos_y) + (ball_pos_z - p1_pos_z) * (ball_pos_z - p1_pos_z)), sqrt((ball_pos_x - p2_pos_x) * (ball_pos_x - p2_pos_x) + (ball_pos_y - p2_pos_y) * (ball_pos_y - p2_pos_y) + (ball_pos_z - p2_pos_z) * (ball_pos_z - p2_pos_z))) AS team_A_min_dist,
         least(sqrt((ball_pos_x - p3_pos_x) * (ball_pos_x - p3_pos_x) + (ball_pos_y - p3_pos_y) * (ball_pos_y - p3_pos_y) + (ball_pos_z - p3_pos_z) * (ball_pos_z - p3_pos_z)), sqrt((ball_pos_x - p4_pos_x) * (ball_pos_x - p4_pos_x) + (ball_pos_y - p4_pos_y) * (ball_pos_y - p4_pos_y) + (ball_pos_z - p4_pos_z) * (ball_pos_z - p4_pos_z)), sqrt((ball_pos_x - p5_pos_x) * (ball_pos_x - p5_pos_x) + (ball_pos_y - p5_pos_y) * (ball_pos_y - p5_pos_y) + (ball_pos_z - p5_pos_z) * (ball_pos_z - p5_pos_z))) AS team_B_min_dist
  FROM valid
),
m AS (SELECT median(ball_pos_x) AS ball_pos_x, median(ball_pos_y) AS ball_pos_y, median(ball_pos_z) AS ball_pos_z, median(ball_vel_x) AS ball_vel_x, median(ball_vel_y) AS ball_vel_y, median(ball_vel_z) AS ball_vel_z, median(ball_speed) AS ball_speed, median(dist_to_goal_A) AS dist_to_goal_A, median(dist_to_goal_B) AS dist_to_goal_B, median(team_A_avg_boost) AS team_A_avg_boost, median(team_B_avg_boost) AS team_B_avg_boost, median(team_A_avg_y) AS team_A_avg_y, median(team_B_avg_y) AS team_B_avg_y, median(team_A_min_dist) AS team_A_min_dist, median(team_B_min_dist) AS team_B_min_dist, median(event_time) AS event_time, median(p0_boost) AS p0_boost, median(p1_boost) AS p1_boost, median(p2_boost) AS p2_boost, median(p3_boost) AS p3_boost, median(p4_boost) AS p4_boost, median(p5_boost) AS p5_boost, median(boost0_timer) AS boost0_timer, median(boost1_timer) AS boost1_timer, median(boost2_timer) AS boost2_timer, median(boost3_timer) AS boost3_timer, median(boost4_timer) AS boost4_timer, median(boost5_timer) AS boost5_timer FROM featured),
i AS (SELECT f.frame_id, coalesce(f.ball_pos_x, m.ball_pos_x) AS ball_pos_x, coalesce(f.ball_pos_y, m.ball_pos_y) AS ball_pos_y, coalesce(f.ball_pos_z, m.ball_pos_z) AS ball_pos_z, coalesce(f.ball_vel_x, m.ball_vel_x) AS ball_vel_x, coalesce(f.ball_vel_y, m.ball_vel_y) AS ball_vel_y, coalesce(f.ball_vel_z, m.ball_vel_z) AS ball_vel_z, coalesce(f.ball_speed, m.ball_speed) AS ball_speed, coalesce(f.dist_to_goal_A, m.dist_to_goal_A) AS dist_to_goal_A, coalesce(f.dist_to_goal_B, m.dist_to_goal_B) AS dist_to_goal_B, coalesce(f.team_A_avg_boost, m.team_A_avg_boost) AS team_A_avg_boost, coalesce(f.team_B_avg_boost, m.team_B_avg_boost) AS team_B_avg_boost, coalesce(f.team_A_avg_y, m.team_A_avg_y) AS team_A_avg_y, coalesce(f.team_B_avg_y, m.team_B_avg_y) AS team_B_avg_y, coalesce(f.team_A_min_dist, m.team_A_min_dist) AS team_A_min_dist, coalesce(f.team_B_min_dist, m.team_B_min_dist) AS team_B_min_dist, coalesce(f.event_time, m.event_time) AS event_time, coalesce(f.p0_boost, m.p0_boost) AS p0_boost, coalesce(f.p1_boost, m.p1_boost) AS p1_boost, coalesce(f.p2_boost, m.p2_boost) AS p2_boost, coalesce(f.p3_boost, m.p3_boost) AS p3_boost, coalesce(f.p4_boost, m.p4_boost) AS p4_boost, coalesce(f.p5_boost, m.p5_boost) AS p5_boost, coalesce(f.boost0_timer, m.boost0_timer) AS boost0_timer, coalesce(f.boost1_timer, m.boost1_timer) AS boost1_timer, coalesce(f.boost2_timer, m.boost2_timer) AS boost2_timer, coalesce(f.boost3_timer, m.boost3_timer) AS boost3_timer, coalesce(f.boost4_timer, m.boost4_timer) AS boost4_timer, coalesce(f.boost5_timer, m.boost5_timer) AS boost5_timer FROM featured f, m),
s AS (SELECT avg(ball_pos_x) AS ball_pos_x_m, CASE WHEN stddev_pop(ball_pos_x) = 0 THEN 1 ELSE stddev_pop(ball_pos_x) END AS ball_pos_x_s, avg(ball_pos_y) AS ball_pos_y_m, CASE WHEN stddev_pop(ball_pos_y) = 0 THEN 1 ELSE stddev_pop(ball_pos_y) END AS ball_pos_y_s, avg(ball_pos_z) AS ball_pos_z_m, CASE WHEN stddev_pop(ball_pos_z) = 0 THEN 1 ELSE stddev_pop(ball_pos_z) END AS ball_pos_z_s, avg(ball_vel_x) AS ball_vel_x_m, CASE WHEN stddev_pop(ball_vel_x) = 0 THEN 1 ELSE stddev_pop(ball_vel_x) END AS ball_vel_x_s, avg(ball_vel_y) AS ball_vel_y_m, CASE WHEN stddev_pop(ball_vel_y) = 0 THEN 1 ELSE stddev_pop(ball_vel_y) END AS ball_vel_y_s, avg(ball_vel_z) AS ball_vel_z_m, CASE WHEN stddev_pop(ball_vel_z) = 0 THEN 1 ELSE stddev_pop(ball_vel_z) END AS ball_vel_z_s, avg(ball_speed) AS ball_speed_m, CASE WHEN stddev_pop(ball_speed) = 0 THEN 1 ELSE stddev_pop(ball_speed) END AS ball_speed_s, avg(dist_to_goal_A) AS dist_to_goal_A_m, CASE WHEN stddev_pop(dist_to_goal_A) = 0 THEN 1 ELSE stddev_pop(dist_to_goal_A) END AS dist_to_goal_A_s, avg(dist_to_goal_B) AS dist_to_goal_B_m, CASE WHEN stddev_pop(dist_to_goal_B) = 0 THEN 1 ELSE stddev_pop(dist_to_goal_B) END AS dist_to_goal_B_s, avg(team_A_avg_boost) AS team_A_avg_boost_m, CASE WHEN stddev_pop(team_A_avg_boost) = 0 THEN 1 ELSE stddev_pop(team_A_avg_boost) END AS team_A_avg_boost_s, avg(team_B_avg_boost) AS team_B_avg_boost_m, CASE WHEN stddev_pop(team_B_avg_boost) = 0 THEN 1 ELSE stddev_pop(team_B_avg_boost) END AS team_B_avg_boost_s, avg(team_A_avg_y) AS team_A_avg_y_m, CASE WHEN stddev_pop(team_A_avg_y) = 0 THEN 1 ELSE stddev_pop(team_A_avg_y) END AS team_A_avg_y_s, avg(team_B_avg_y) AS team_B_avg_y_m, CASE WHEN stddev_pop(team_B_avg_y) = 0 THEN 1 ELSE stddev_pop(team_B_avg_y) END AS team_B_avg_y_s, avg(team_A_min_dist) AS team_A_min_dist_m, CASE WHEN stddev_pop(team_A_min_dist) = 0 THEN 1 ELSE stddev_pop(team_A_min_dist) END AS team_A_min_dist_s, avg(team_B_min_dist) AS team_B_min_dist_m, CASE WHEN stddev_pop(team_B_min_dist) = 0 THEN 1 ELSE stddev_pop(team_B_min_dist) END AS team_B_min_dist_s, avg(event_time) AS event_time_m, CASE WHEN stddev_pop(event_time) = 0 THEN 1 ELSE stddev_pop(event_time) END AS event_time_s, avg(p0_boost) AS p0_boost_m, CASE WHEN stddev_pop(p0_boost) = 0 THEN 1 ELSE stddev_pop(p0_boost) END AS p0_boost_s, avg(p1_boost) AS p1_boost_m, CASE WHEN stddev_pop(p1_boost) = 0 THEN 1 ELSE stddev_pop(p1_boost) END AS p1_boost_s, avg(p2_boost) AS p2_boost_m, CASE WHEN stddev_pop(p2_boost) = 0 THEN 1 ELSE stddev_pop(p2_boost) END AS p2_boost_s, avg(p3_boost) AS p3_boost_m, CASE WHEN stddev_pop(p3_boost) = 0 THEN 1 ELSE stddev_pop(p3_boost) END AS p3_boost_s, avg(p4_boost) AS p4_boost_m, CASE WHEN stddev_pop(p4_boost) = 0 THEN 1 ELSE stddev_pop(p4_boost) END AS p4_boost_s, avg(p5_boost) AS p5_boost_m, CASE WHEN stddev_pop(p5_boost) = 0 THEN 1 ELSE stddev_pop(p5_boost) END AS p5_boost_s, avg(boost0_timer) AS boost0_timer_m, CASE WHEN stddev_pop(boost0_timer) = 0 THEN 1 ELSE stddev_pop(boost0_timer) END AS boost0_timer_s, avg(boost1_timer) AS boost1_timer_m, CASE WHEN stddev_pop(boost1_timer) = 0 THEN 1 ELSE stddev_pop(boost1_timer) END AS boost1_timer_s, avg(boost2_timer) AS boost2_timer_m, CASE WHEN stddev_pop(boost2_timer) = 0 THEN 1 ELSE stddev_pop(boost2_timer) END AS boost2_timer_s, avg(boost3_timer) AS boost3_timer_m, CASE WHEN stddev_pop(boost3_timer) = 0 THEN 1 ELSE stddev_pop(boost3_timer) END AS boost3_timer_s, avg(boost4_timer) AS boost4_timer_m, CASE WHEN stddev_pop(boost4_timer) = 0 THEN 1 ELSE stddev_pop(boost4_timer) END AS boost4_timer_s, avg(boost5_timer) AS boost5_timer_m, CASE WHEN stddev_pop(boost5_timer) = 0 THEN 1 ELSE stddev_pop(boost5_timer) END AS boost5_timer_s FROM i)
SELECT frame_id, (ball_pos_x - ball_pos_x_m) / ball_pos_x_s AS ball_pos_x, (ball_pos_y - ball_pos_y_m) / ball_pos_y_s AS ball_pos_y, (ball_pos_z - ball_pos_z_m) / ball_pos_z_s AS ball_pos_z, (ball_vel_x - ball_vel_x_m) / ball_vel_x_s AS ball_vel_x, (ball_vel_y - ball_vel_y_m) / ball_vel_y_s AS ball_vel_y, (ball_vel_z - ball_vel_z_m) / ball_vel_z_s AS ball_vel_z, (ball_speed - ball_speed_m) / ball_speed_s AS ball_speed, (dist_to_goal_A - dist_to_goal_A_m) / dist_to_goal_A_s AS dist_to_goal_A, (dist_to_goal_B - dist_to_goal_B_m) / dist_to_goal_B_s AS dist_to_goal_B, (team_A_avg_boost - team_A_avg_boost_m) / team_A_avg_boost_s AS team_A_avg_boost, (team_B_avg_boost - team_B_avg_boost_m) / team_B_avg_boost_s AS team_B_avg_boost, (team_A_avg_y - team_A_avg_y_m) / team_A_avg_y_s AS team_A_avg_y, (team_B_avg_y - team_B_avg_y_m) / team_B_avg_y_s AS team_B_avg_y, (team_A_min_dist - team_A_min_dist_m) / team_A_min_dist_s AS team_A_min_dist, (team_B_min_dist - team_B_min_dist_m) / team_B_min_dist_s AS team_B_min_dist, (event_time - event_time_m) / event_time_s AS event_time, (p0_boost - p0_boost_m) / p0_boost_s AS p0_boost, (p1_boost - p1_boost_m) / p1_boost_s AS p1_boost, (p2_boost - p2_boost_m) / p2_boost_s AS p2_boost, (p3_boost - p3_boost_m) / p3_boost_s AS p3_boost, (p4_boost - p4_boost_m) / p4_boost_s AS p4_boost, (p5_boost - p5_boost_m) / p5_boost_s AS p5_boost, (boost0_timer - boost0_timer_m) / boost0_timer_s AS boost0_timer, (boost1_timer - boost1_timer_m) / boost1_timer_s AS boost1_timer, (boost2_timer - boost2_timer_m) / boost2_timer_s AS boost2_timer, (boost3_timer - boost3_timer_m) / boost3_timer_s AS boost3_timer, (boost4_timer - boost4_timer_m) / boost4_timer_s AS boost4_timer, (boost5_timer - boost5_timer_m) / boost5_timer_s AS boost5_timer FROM i, s
