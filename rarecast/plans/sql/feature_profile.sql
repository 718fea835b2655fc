-- feature_profile: reference statement over the tables registered as views.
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
)
SELECT 'ball_pos_x' AS feature, count(ball_pos_x) AS n, count(*) - count(ball_pos_x) AS nulls, min(ball_pos_x)::DOUBLE AS min, max(ball_pos_x)::DOUBLE AS max, avg(ball_pos_x) AS mean, CASE WHEN count(ball_pos_x) >= 2 THEN stddev_samp(ball_pos_x) END AS stddev, quantile_cont(ball_pos_x, 0.25) AS q1, quantile_cont(ball_pos_x, 0.5) AS median, quantile_cont(ball_pos_x, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature, count(ball_pos_y) AS n, count(*) - count(ball_pos_y) AS nulls, min(ball_pos_y)::DOUBLE AS min, max(ball_pos_y)::DOUBLE AS max, avg(ball_pos_y) AS mean, CASE WHEN count(ball_pos_y) >= 2 THEN stddev_samp(ball_pos_y) END AS stddev, quantile_cont(ball_pos_y, 0.25) AS q1, quantile_cont(ball_pos_y, 0.5) AS median, quantile_cont(ball_pos_y, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature, count(ball_pos_z) AS n, count(*) - count(ball_pos_z) AS nulls, min(ball_pos_z)::DOUBLE AS min, max(ball_pos_z)::DOUBLE AS max, avg(ball_pos_z) AS mean, CASE WHEN count(ball_pos_z) >= 2 THEN stddev_samp(ball_pos_z) END AS stddev, quantile_cont(ball_pos_z, 0.25) AS q1, quantile_cont(ball_pos_z, 0.5) AS median, quantile_cont(ball_pos_z, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature, count(ball_vel_x) AS n, count(*) - count(ball_vel_x) AS nulls, min(ball_vel_x)::DOUBLE AS min, max(ball_vel_x)::DOUBLE AS max, avg(ball_vel_x) AS mean, CASE WHEN count(ball_vel_x) >= 2 THEN stddev_samp(ball_vel_x) END AS stddev, quantile_cont(ball_vel_x, 0.25) AS q1, quantile_cont(ball_vel_x, 0.5) AS median, quantile_cont(ball_vel_x, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature, count(ball_vel_y) AS n, count(*) - count(ball_vel_y) AS nulls, min(ball_vel_y)::DOUBLE AS min, max(ball_vel_y)::DOUBLE AS max, avg(ball_vel_y) AS mean, CASE WHEN count(ball_vel_y) >= 2 THEN stddev_samp(ball_vel_y) END AS stddev, quantile_cont(ball_vel_y, 0.25) AS q1, quantile_cont(ball_vel_y, 0.5) AS median, quantile_cont(ball_vel_y, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature, count(ball_vel_z) AS n, count(*) - count(ball_vel_z) AS nulls, min(ball_vel_z)::DOUBLE AS min, max(ball_vel_z)::DOUBLE AS max, avg(ball_vel_z) AS mean, CASE WHEN count(ball_vel_z) >= 2 THEN stddev_samp(ball_vel_z) END AS stddev, quantile_cont(ball_vel_z, 0.25) AS q1, quantile_cont(ball_vel_z, 0.5) AS median, quantile_cont(ball_vel_z, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'ball_speed' AS feature, count(ball_speed) AS n, count(*) - count(ball_speed) AS nulls, min(ball_speed)::DOUBLE AS min, max(ball_speed)::DOUBLE AS max, avg(ball_speed) AS mean, CASE WHEN count(ball_speed) >= 2 THEN stddev_samp(ball_speed) END AS stddev, quantile_cont(ball_speed, 0.25) AS q1, quantile_cont(ball_speed, 0.5) AS median, quantile_cont(ball_speed, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature, count(dist_to_goal_A) AS n, count(*) - count(dist_to_goal_A) AS nulls, min(dist_to_goal_A)::DOUBLE AS min, max(dist_to_goal_A)::DOUBLE AS max, avg(dist_to_goal_A) AS mean, CASE WHEN count(dist_to_goal_A) >= 2 THEN stddev_samp(dist_to_goal_A) END AS stddev, quantile_cont(dist_to_goal_A, 0.25) AS q1, quantile_cont(dist_to_goal_A, 0.5) AS median, quantile_cont(dist_to_goal_A, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature, count(dist_to_goal_B) AS n, count(*) - count(dist_to_goal_B) AS nulls, min(dist_to_goal_B)::DOUBLE AS min, max(dist_to_goal_B)::DOUBLE AS max, avg(dist_to_goal_B) AS mean, CASE WHEN count(dist_to_goal_B) >= 2 THEN stddev_samp(dist_to_goal_B) END AS stddev, quantile_cont(dist_to_goal_B, 0.25) AS q1, quantile_cont(dist_to_goal_B, 0.5) AS median, quantile_cont(dist_to_goal_B, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature, count(team_A_avg_boost) AS n, count(*) - count(team_A_avg_boost) AS nulls, min(team_A_avg_boost)::DOUBLE AS min, max(team_A_avg_boost)::DOUBLE AS max, avg(team_A_avg_boost) AS mean, CASE WHEN count(team_A_avg_boost) >= 2 THEN stddev_samp(team_A_avg_boost) END AS stddev, quantile_cont(team_A_avg_boost, 0.25) AS q1, quantile_cont(team_A_avg_boost, 0.5) AS median, quantile_cont(team_A_avg_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature, count(team_B_avg_boost) AS n, count(*) - count(team_B_avg_boost) AS nulls, min(team_B_avg_boost)::DOUBLE AS min, max(team_B_avg_boost)::DOUBLE AS max, avg(team_B_avg_boost) AS mean, CASE WHEN count(team_B_avg_boost) >= 2 THEN stddev_samp(team_B_avg_boost) END AS stddev, quantile_cont(team_B_avg_boost, 0.25) AS q1, quantile_cont(team_B_avg_boost, 0.5) AS median, quantile_cont(team_B_avg_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature, count(team_A_avg_y) AS n, count(*) - count(team_A_avg_y) AS nulls, min(team_A_avg_y)::DOUBLE AS min, max(team_A_avg_y)::DOUBLE AS max, avg(team_A_avg_y) AS mean, CASE WHEN count(team_A_avg_y) >= 2 THEN stddev_samp(team_A_avg_y) END AS stddev, quantile_cont(team_A_avg_y, 0.25) AS q1, quantile_cont(team_A_avg_y, 0.5) AS median, quantile_cont(team_A_avg_y, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature, count(team_B_avg_y) AS n, count(*) - count(team_B_avg_y) AS nulls, min(team_B_avg_y)::DOUBLE AS min, max(team_B_avg_y)::DOUBLE AS max, avg(team_B_avg_y) AS mean, CASE WHEN count(team_B_avg_y) >= 2 THEN stddev_samp(team_B_avg_y) END AS stddev, quantile_cont(team_B_avg_y, 0.25) AS q1, quantile_cont(team_B_avg_y, 0.5) AS median, quantile_cont(team_B_avg_y, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature, count(team_A_min_dist) AS n, count(*) - count(team_A_min_dist) AS nulls, min(team_A_min_dist)::DOUBLE AS min, max(team_A_min_dist)::DOUBLE AS max, avg(team_A_min_dist) AS mean, CASE WHEN count(team_A_min_dist) >= 2 THEN stddev_samp(team_A_min_dist) END AS stddev, quantile_cont(team_A_min_dist, 0.25) AS q1, quantile_cont(team_A_min_dist, 0.5) AS median, quantile_cont(team_A_min_dist, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature, count(team_B_min_dist) AS n, count(*) - count(team_B_min_dist) AS nulls, min(team_B_min_dist)::DOUBLE AS min, max(team_B_min_dist)::DOUBLE AS max, avg(team_B_min_dist) AS mean, CASE WHEN count(team_B_min_dist) >= 2 THEN stddev_samp(team_B_min_dist) END AS stddev, quantile_cont(team_B_min_dist, 0.25) AS q1, quantile_cont(team_B_min_dist, 0.5) AS median, quantile_cont(team_B_min_dist, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'event_time' AS feature, count(event_time) AS n, count(*) - count(event_time) AS nulls, min(event_time)::DOUBLE AS min, max(event_time)::DOUBLE AS max, avg(event_time) AS mean, CASE WHEN count(event_time) >= 2 THEN stddev_samp(event_time) END AS stddev, quantile_cont(event_time, 0.25) AS q1, quantile_cont(event_time, 0.5) AS median, quantile_cont(event_time, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'p0_boost' AS feature, count(p0_boost) AS n, count(*) - count(p0_boost) AS nulls, min(p0_boost)::DOUBLE AS min, max(p0_boost)::DOUBLE AS max, avg(p0_boost) AS mean, CASE WHEN count(p0_boost) >= 2 THEN stddev_samp(p0_boost) END AS stddev, quantile_cont(p0_boost, 0.25) AS q1, quantile_cont(p0_boost, 0.5) AS median, quantile_cont(p0_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'p1_boost' AS feature, count(p1_boost) AS n, count(*) - count(p1_boost) AS nulls, min(p1_boost)::DOUBLE AS min, max(p1_boost)::DOUBLE AS max, avg(p1_boost) AS mean, CASE WHEN count(p1_boost) >= 2 THEN stddev_samp(p1_boost) END AS stddev, quantile_cont(p1_boost, 0.25) AS q1, quantile_cont(p1_boost, 0.5) AS median, quantile_cont(p1_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'p2_boost' AS feature, count(p2_boost) AS n, count(*) - count(p2_boost) AS nulls, min(p2_boost)::DOUBLE AS min, max(p2_boost)::DOUBLE AS max, avg(p2_boost) AS mean, CASE WHEN count(p2_boost) >= 2 THEN stddev_samp(p2_boost) END AS stddev, quantile_cont(p2_boost, 0.25) AS q1, quantile_cont(p2_boost, 0.5) AS median, quantile_cont(p2_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'p3_boost' AS feature, count(p3_boost) AS n, count(*) - count(p3_boost) AS nulls, min(p3_boost)::DOUBLE AS min, max(p3_boost)::DOUBLE AS max, avg(p3_boost) AS mean, CASE WHEN count(p3_boost) >= 2 THEN stddev_samp(p3_boost) END AS stddev, quantile_cont(p3_boost, 0.25) AS q1, quantile_cont(p3_boost, 0.5) AS median, quantile_cont(p3_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'p4_boost' AS feature, count(p4_boost) AS n, count(*) - count(p4_boost) AS nulls, min(p4_boost)::DOUBLE AS min, max(p4_boost)::DOUBLE AS max, avg(p4_boost) AS mean, CASE WHEN count(p4_boost) >= 2 THEN stddev_samp(p4_boost) END AS stddev, quantile_cont(p4_boost, 0.25) AS q1, quantile_cont(p4_boost, 0.5) AS median, quantile_cont(p4_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'p5_boost' AS feature, count(p5_boost) AS n, count(*) - count(p5_boost) AS nulls, min(p5_boost)::DOUBLE AS min, max(p5_boost)::DOUBLE AS max, avg(p5_boost) AS mean, CASE WHEN count(p5_boost) >= 2 THEN stddev_samp(p5_boost) END AS stddev, quantile_cont(p5_boost, 0.25) AS q1, quantile_cont(p5_boost, 0.5) AS median, quantile_cont(p5_boost, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature, count(boost0_timer) AS n, count(*) - count(boost0_timer) AS nulls, min(boost0_timer)::DOUBLE AS min, max(boost0_timer)::DOUBLE AS max, avg(boost0_timer) AS mean, CASE WHEN count(boost0_timer) >= 2 THEN stddev_samp(boost0_timer) END AS stddev, quantile_cont(boost0_timer, 0.25) AS q1, quantile_cont(boost0_timer, 0.5) AS median, quantile_cont(boost0_timer, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature, count(boost1_timer) AS n, count(*) - count(boost1_timer) AS nulls, min(boost1_timer)::DOUBLE AS min, max(boost1_timer)::DOUBLE AS max, avg(boost1_timer) AS mean, CASE WHEN count(boost1_timer) >= 2 THEN stddev_samp(boost1_timer) END AS stddev, quantile_cont(boost1_timer, 0.25) AS q1, quantile_cont(boost1_timer, 0.5) AS median, quantile_cont(boost1_timer, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature, count(boost2_timer) AS n, count(*) - count(boost2_timer) AS nulls, min(boost2_timer)::DOUBLE AS min, max(boost2_timer)::DOUBLE AS max, avg(boost2_timer) AS mean, CASE WHEN count(boost2_timer) >= 2 THEN stddev_samp(boost2_timer) END AS stddev, quantile_cont(boost2_timer, 0.25) AS q1, quantile_cont(boost2_timer, 0.5) AS median, quantile_cont(boost2_timer, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature, count(boost3_timer) AS n, count(*) - count(boost3_timer) AS nulls, min(boost3_timer)::DOUBLE AS min, max(boost3_timer)::DOUBLE AS max, avg(boost3_timer) AS mean, CASE WHEN count(boost3_timer) >= 2 THEN stddev_samp(boost3_timer) END AS stddev, quantile_cont(boost3_timer, 0.25) AS q1, quantile_cont(boost3_timer, 0.5) AS median, quantile_cont(boost3_timer, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature, count(boost4_timer) AS n, count(*) - count(boost4_timer) AS nulls, min(boost4_timer)::DOUBLE AS min, max(boost4_timer)::DOUBLE AS max, avg(boost4_timer) AS mean, CASE WHEN count(boost4_timer) >= 2 THEN stddev_samp(boost4_timer) END AS stddev, quantile_cont(boost4_timer, 0.25) AS q1, quantile_cont(boost4_timer, 0.5) AS median, quantile_cont(boost4_timer, 0.75) AS q3 FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature, count(boost5_timer) AS n, count(*) - count(boost5_timer) AS nulls, min(boost5_timer)::DOUBLE AS min, max(boost5_timer)::DOUBLE AS max, avg(boost5_timer) AS mean, CASE WHEN count(boost5_timer) >= 2 THEN stddev_samp(boost5_timer) END AS stddev, quantile_cont(boost5_timer, 0.25) AS q1, quantile_cont(boost5_timer, 0.5) AS median, quantile_cont(boost5_timer, 0.75) AS q3 FROM featured
