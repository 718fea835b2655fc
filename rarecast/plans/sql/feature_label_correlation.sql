-- feature_label_correlation: reference statement over the tables registered as views.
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
SELECT 'ball_pos_x' AS feature, count(ball_pos_x) AS n, CASE WHEN count(ball_pos_x) >= 2 AND var_pop(ball_pos_x) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_pos_x IS NOT NULL) > 0 THEN corr(ball_pos_x, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature, count(ball_pos_y) AS n, CASE WHEN count(ball_pos_y) >= 2 AND var_pop(ball_pos_y) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_pos_y IS NOT NULL) > 0 THEN corr(ball_pos_y, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature, count(ball_pos_z) AS n, CASE WHEN count(ball_pos_z) >= 2 AND var_pop(ball_pos_z) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_pos_z IS NOT NULL) > 0 THEN corr(ball_pos_z, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature, count(ball_vel_x) AS n, CASE WHEN count(ball_vel_x) >= 2 AND var_pop(ball_vel_x) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_vel_x IS NOT NULL) > 0 THEN corr(ball_vel_x, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature, count(ball_vel_y) AS n, CASE WHEN count(ball_vel_y) >= 2 AND var_pop(ball_vel_y) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_vel_y IS NOT NULL) > 0 THEN corr(ball_vel_y, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature, count(ball_vel_z) AS n, CASE WHEN count(ball_vel_z) >= 2 AND var_pop(ball_vel_z) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_vel_z IS NOT NULL) > 0 THEN corr(ball_vel_z, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature, count(ball_speed) AS n, CASE WHEN count(ball_speed) >= 2 AND var_pop(ball_speed) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE ball_speed IS NOT NULL) > 0 THEN corr(ball_speed, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature, count(dist_to_goal_A) AS n, CASE WHEN count(dist_to_goal_A) >= 2 AND var_pop(dist_to_goal_A) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE dist_to_goal_A IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature, count(dist_to_goal_B) AS n, CASE WHEN count(dist_to_goal_B) >= 2 AND var_pop(dist_to_goal_B) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE dist_to_goal_B IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature, count(team_A_avg_boost) AS n, CASE WHEN count(team_A_avg_boost) >= 2 AND var_pop(team_A_avg_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature, count(team_B_avg_boost) AS n, CASE WHEN count(team_B_avg_boost) >= 2 AND var_pop(team_B_avg_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature, count(team_A_avg_y) AS n, CASE WHEN count(team_A_avg_y) >= 2 AND var_pop(team_A_avg_y) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE team_A_avg_y IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature, count(team_B_avg_y) AS n, CASE WHEN count(team_B_avg_y) >= 2 AND var_pop(team_B_avg_y) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE team_B_avg_y IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature, count(team_A_min_dist) AS n, CASE WHEN count(team_A_min_dist) >= 2 AND var_pop(team_A_min_dist) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE team_A_min_dist IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature, count(team_B_min_dist) AS n, CASE WHEN count(team_B_min_dist) >= 2 AND var_pop(team_B_min_dist) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE team_B_min_dist IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature, count(event_time) AS n, CASE WHEN count(event_time) >= 2 AND var_pop(event_time) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE event_time IS NOT NULL) > 0 THEN corr(event_time, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature, count(p0_boost) AS n, CASE WHEN count(p0_boost) >= 2 AND var_pop(p0_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE p0_boost IS NOT NULL) > 0 THEN corr(p0_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature, count(p1_boost) AS n, CASE WHEN count(p1_boost) >= 2 AND var_pop(p1_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE p1_boost IS NOT NULL) > 0 THEN corr(p1_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature, count(p2_boost) AS n, CASE WHEN count(p2_boost) >= 2 AND var_pop(p2_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE p2_boost IS NOT NULL) > 0 THEN corr(p2_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature, count(p3_boost) AS n, CASE WHEN count(p3_boost) >= 2 AND var_pop(p3_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE p3_boost IS NOT NULL) > 0 THEN corr(p3_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature, count(p4_boost) AS n, CASE WHEN count(p4_boost) >= 2 AND var_pop(p4_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE p4_boost IS NOT NULL) > 0 THEN corr(p4_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature, count(p5_boost) AS n, CASE WHEN count(p5_boost) >= 2 AND var_pop(p5_boost) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE p5_boost IS NOT NULL) > 0 THEN corr(p5_boost, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature, count(boost0_timer) AS n, CASE WHEN count(boost0_timer) >= 2 AND var_pop(boost0_timer) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE boost0_timer IS NOT NULL) > 0 THEN corr(boost0_timer, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature, count(boost1_timer) AS n, CASE WHEN count(boost1_timer) >= 2 AND var_pop(boost1_timer) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE boost1_timer IS NOT NULL) > 0 THEN corr(boost1_timer, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature, count(boost2_timer) AS n, CASE WHEN count(boost2_timer) >= 2 AND var_pop(boost2_timer) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE boost2_timer IS NOT NULL) > 0 THEN corr(boost2_timer, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature, count(boost3_timer) AS n, CASE WHEN count(boost3_timer) >= 2 AND var_pop(boost3_timer) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE boost3_timer IS NOT NULL) > 0 THEN corr(boost3_timer, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature, count(boost4_timer) AS n, CASE WHEN count(boost4_timer) >= 2 AND var_pop(boost4_timer) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE boost4_timer IS NOT NULL) > 0 THEN corr(boost4_timer, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature, count(boost5_timer) AS n, CASE WHEN count(boost5_timer) >= 2 AND var_pop(boost5_timer) > 0 AND var_pop(team_A_scoring_within_10sec) FILTER (WHERE boost5_timer IS NOT NULL) > 0 THEN corr(boost5_timer, team_A_scoring_within_10sec::DOUBLE) END AS correlation FROM featured
