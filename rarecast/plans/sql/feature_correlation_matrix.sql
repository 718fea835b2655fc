-- feature_correlation_matrix: reference statement over the tables registered as views.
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
SELECT 'ball_pos_x' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_pos_x IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_pos_x, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_pos_x, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_pos_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_pos_x, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_pos_x, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_pos_x, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_pos_x IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_pos_x, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_pos_x IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_pos_x, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_pos_x IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_pos_x, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_pos_x IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_pos_x, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_pos_x IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_pos_x, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_pos_x IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_pos_x, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_pos_x IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_pos_x, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_pos_x IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_pos_x, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_pos_x IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_pos_x, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_x' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_x IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_x IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_pos_x IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_pos_x, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_pos_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_pos_y, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_pos_y, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_pos_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_pos_y, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_pos_y, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_pos_y, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_pos_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_pos_y, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_pos_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_pos_y, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_pos_y IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_pos_y, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_pos_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_pos_y, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_pos_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_pos_y, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_pos_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_pos_y, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_pos_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_pos_y, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_pos_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_pos_y, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_pos_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_pos_y, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_y' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_y IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_pos_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_pos_y, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_pos_z IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_pos_z, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_pos_z, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_pos_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_pos_z, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_pos_z, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_pos_z, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_pos_z IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_pos_z, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_pos_z IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_pos_z, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_pos_z IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_pos_z, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_pos_z IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_pos_z, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_pos_z IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_pos_z, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_pos_z IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_pos_z, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_pos_z IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_pos_z, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_pos_z IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_pos_z, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_pos_z IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_pos_z, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_pos_z' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_pos_z IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_pos_z) FILTER (WHERE ball_pos_z IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_pos_z IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_pos_z, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_vel_x IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_vel_x, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_vel_x, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_vel_x IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_vel_x, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_vel_x, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_vel_x, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_vel_x IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_vel_x, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_vel_x IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_vel_x, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_vel_x IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_vel_x, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_vel_x IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_vel_x, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_vel_x IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_vel_x, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_vel_x IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_vel_x, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_vel_x IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_vel_x, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_vel_x IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_vel_x, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_vel_x IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_vel_x, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_x' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_x IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_x IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_vel_x IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_vel_x, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_vel_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_vel_y, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_vel_y, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_vel_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_vel_y, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_vel_y, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_vel_y, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_vel_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_vel_y, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_vel_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_vel_y, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_vel_y IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_vel_y, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_vel_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_vel_y, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_vel_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_vel_y, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_vel_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_vel_y, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_vel_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_vel_y, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_vel_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_vel_y, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_vel_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_vel_y, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_y' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_y IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_vel_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_vel_y, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_vel_z IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_vel_z, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_vel_z, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_vel_z IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_vel_z, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_vel_z, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_vel_z, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_vel_z IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_vel_z, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_vel_z IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_vel_z, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_vel_z IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_vel_z, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_vel_z IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_vel_z, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_vel_z IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_vel_z, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_vel_z IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_vel_z, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_vel_z IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_vel_z, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_vel_z IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_vel_z, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_vel_z IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_vel_z, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_vel_z' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_vel_z IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_vel_z) FILTER (WHERE ball_vel_z IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_vel_z IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_vel_z, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(ball_speed, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(ball_speed, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE ball_speed IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(ball_speed, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(ball_speed, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(ball_speed, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE ball_speed IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(ball_speed, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(ball_speed, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(ball_speed, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE ball_speed IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(ball_speed, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(ball_speed, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(ball_speed, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE ball_speed IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(ball_speed, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE ball_speed IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(ball_speed, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE ball_speed IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(ball_speed, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE ball_speed IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(ball_speed, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE ball_speed IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(ball_speed, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE ball_speed IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(ball_speed, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE ball_speed IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(ball_speed, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE ball_speed IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(ball_speed, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE ball_speed IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(ball_speed, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE ball_speed IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(ball_speed, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE ball_speed IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(ball_speed, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE ball_speed IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(ball_speed, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE ball_speed IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(ball_speed, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE ball_speed IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(ball_speed, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE ball_speed IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(ball_speed, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE ball_speed IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(ball_speed, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'ball_speed' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ball_speed IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(ball_speed) FILTER (WHERE ball_speed IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE ball_speed IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(ball_speed, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE dist_to_goal_A IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(dist_to_goal_A, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(dist_to_goal_A, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_A IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(dist_to_goal_A, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE dist_to_goal_A IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(dist_to_goal_A, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE dist_to_goal_A IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(dist_to_goal_A, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE dist_to_goal_A IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_A, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_A, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_A, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_A, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_A, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_A, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_A' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE dist_to_goal_A IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_A, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE dist_to_goal_B IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(dist_to_goal_B, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(dist_to_goal_B, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(dist_to_goal_B, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE dist_to_goal_B IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(dist_to_goal_B, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE dist_to_goal_B IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(dist_to_goal_B, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE dist_to_goal_B IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(dist_to_goal_B, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_B, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_B, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_B, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_B, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_B, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'dist_to_goal_B' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(dist_to_goal_B) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE dist_to_goal_B IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(dist_to_goal_B, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE team_A_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(team_A_avg_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(team_A_avg_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE team_A_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(team_A_avg_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE team_A_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(team_A_avg_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE team_A_avg_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(team_A_avg_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(team_A_avg_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(team_A_avg_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(team_A_avg_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(team_A_avg_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(team_A_avg_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(team_A_avg_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE team_A_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(team_A_avg_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE team_B_avg_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(team_B_avg_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(team_B_avg_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE team_B_avg_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(team_B_avg_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_avg_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(team_B_avg_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE team_B_avg_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(team_B_avg_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(team_B_avg_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(team_B_avg_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(team_B_avg_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(team_B_avg_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(team_B_avg_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(team_B_avg_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE team_B_avg_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(team_B_avg_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE team_A_avg_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(team_A_avg_y, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(team_A_avg_y, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE team_A_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(team_A_avg_y, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE team_A_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(team_A_avg_y, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE team_A_avg_y IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(team_A_avg_y, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE team_A_avg_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(team_A_avg_y, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(team_A_avg_y, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(team_A_avg_y, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(team_A_avg_y, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(team_A_avg_y, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(team_A_avg_y, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_avg_y' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE team_A_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(team_A_avg_y, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE team_B_avg_y IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(team_B_avg_y, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(team_B_avg_y, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE team_B_avg_y IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(team_B_avg_y, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_avg_y IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(team_B_avg_y, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE team_B_avg_y IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(team_B_avg_y, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE team_B_avg_y IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(team_B_avg_y, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(team_B_avg_y, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(team_B_avg_y, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(team_B_avg_y, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(team_B_avg_y, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(team_B_avg_y, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_avg_y' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE team_B_avg_y IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(team_B_avg_y, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE team_A_min_dist IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(team_A_min_dist, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(team_A_min_dist, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE team_A_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(team_A_min_dist, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(team_A_min_dist, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE team_A_min_dist IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(team_A_min_dist, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE team_A_min_dist IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(team_A_min_dist, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(team_A_min_dist, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(team_A_min_dist, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(team_A_min_dist, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(team_A_min_dist, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(team_A_min_dist, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_A_min_dist' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(team_A_min_dist) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE team_A_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(team_A_min_dist, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE team_B_min_dist IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(team_B_min_dist, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(team_B_min_dist, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE team_B_min_dist IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(team_B_min_dist, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(team_B_min_dist, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE team_B_min_dist IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(team_B_min_dist, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE team_B_min_dist IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(team_B_min_dist, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(team_B_min_dist, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(team_B_min_dist, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(team_B_min_dist, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(team_B_min_dist, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(team_B_min_dist, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'team_B_min_dist' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(team_B_min_dist) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE team_B_min_dist IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(team_B_min_dist, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE event_time IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(event_time, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE event_time IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(event_time, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE event_time IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(event_time, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE event_time IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(event_time, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE event_time IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(event_time, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE event_time IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(event_time, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE event_time IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(event_time, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(event_time, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE event_time IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(event_time, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(event_time, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(event_time, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE event_time IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(event_time, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE event_time IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(event_time, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE event_time IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(event_time, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE event_time IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(event_time, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(event_time, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE event_time IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(event_time, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE event_time IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(event_time, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE event_time IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(event_time, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE event_time IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(event_time, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE event_time IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(event_time, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE event_time IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(event_time, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE event_time IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(event_time, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE event_time IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(event_time, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE event_time IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(event_time, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE event_time IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(event_time, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE event_time IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(event_time, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'event_time' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE event_time IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE event_time IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(event_time) FILTER (WHERE event_time IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE event_time IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(event_time, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(p0_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(p0_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE p0_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(p0_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(p0_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(p0_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE p0_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(p0_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE p0_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(p0_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(p0_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE p0_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(p0_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(p0_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(p0_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE p0_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(p0_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE p0_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(p0_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE p0_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(p0_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE p0_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(p0_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE p0_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(p0_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(p0_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE p0_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(p0_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE p0_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(p0_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE p0_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(p0_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE p0_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(p0_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE p0_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(p0_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE p0_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(p0_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE p0_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(p0_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE p0_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(p0_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE p0_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(p0_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE p0_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(p0_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p0_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p0_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(p0_boost) FILTER (WHERE p0_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE p0_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(p0_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(p1_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(p1_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE p1_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(p1_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(p1_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(p1_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE p1_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(p1_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE p1_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(p1_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(p1_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE p1_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(p1_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(p1_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(p1_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE p1_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(p1_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE p1_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(p1_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE p1_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(p1_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE p1_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(p1_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE p1_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(p1_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE p1_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(p1_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(p1_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE p1_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(p1_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE p1_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(p1_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE p1_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(p1_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE p1_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(p1_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE p1_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(p1_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE p1_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(p1_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE p1_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(p1_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE p1_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(p1_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE p1_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(p1_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p1_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p1_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(p1_boost) FILTER (WHERE p1_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE p1_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(p1_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(p2_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(p2_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE p2_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(p2_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(p2_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(p2_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE p2_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(p2_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE p2_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(p2_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(p2_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE p2_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(p2_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(p2_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(p2_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE p2_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(p2_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE p2_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(p2_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE p2_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(p2_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE p2_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(p2_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE p2_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(p2_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE p2_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(p2_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE p2_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(p2_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(p2_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE p2_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(p2_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE p2_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(p2_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE p2_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(p2_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE p2_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(p2_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE p2_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(p2_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE p2_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(p2_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE p2_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(p2_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE p2_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(p2_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p2_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p2_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(p2_boost) FILTER (WHERE p2_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE p2_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(p2_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(p3_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(p3_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE p3_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(p3_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(p3_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(p3_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE p3_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(p3_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE p3_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(p3_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(p3_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE p3_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(p3_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(p3_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(p3_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE p3_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(p3_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE p3_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(p3_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE p3_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(p3_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE p3_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(p3_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE p3_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(p3_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE p3_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(p3_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE p3_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(p3_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE p3_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(p3_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(p3_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE p3_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(p3_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE p3_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(p3_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE p3_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(p3_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE p3_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(p3_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE p3_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(p3_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE p3_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(p3_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE p3_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(p3_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p3_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p3_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(p3_boost) FILTER (WHERE p3_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE p3_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(p3_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(p4_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(p4_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE p4_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(p4_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(p4_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(p4_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE p4_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(p4_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE p4_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(p4_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(p4_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE p4_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(p4_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(p4_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(p4_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE p4_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(p4_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE p4_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(p4_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE p4_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(p4_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE p4_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(p4_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE p4_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(p4_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE p4_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(p4_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE p4_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(p4_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE p4_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(p4_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE p4_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(p4_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(p4_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE p4_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(p4_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE p4_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(p4_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE p4_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(p4_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE p4_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(p4_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE p4_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(p4_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE p4_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(p4_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p4_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p4_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(p4_boost) FILTER (WHERE p4_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE p4_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(p4_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(p5_boost, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(p5_boost, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE p5_boost IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(p5_boost, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(p5_boost, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(p5_boost, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE p5_boost IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(p5_boost, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE p5_boost IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(p5_boost, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(p5_boost, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE p5_boost IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(p5_boost, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(p5_boost, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(p5_boost, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE p5_boost IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(p5_boost, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE p5_boost IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(p5_boost, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE p5_boost IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(p5_boost, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE p5_boost IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(p5_boost, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE p5_boost IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(p5_boost, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE p5_boost IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(p5_boost, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE p5_boost IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(p5_boost, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE p5_boost IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(p5_boost, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE p5_boost IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(p5_boost, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE p5_boost IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(p5_boost, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(p5_boost, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE p5_boost IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(p5_boost, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE p5_boost IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(p5_boost, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE p5_boost IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(p5_boost, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE p5_boost IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(p5_boost, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE p5_boost IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(p5_boost, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'p5_boost' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE p5_boost IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(p5_boost) FILTER (WHERE p5_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE p5_boost IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(p5_boost, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(boost0_timer, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(boost0_timer, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE boost0_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(boost0_timer, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(boost0_timer, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(boost0_timer, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE boost0_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(boost0_timer, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE boost0_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(boost0_timer, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(boost0_timer, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE boost0_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(boost0_timer, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(boost0_timer, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(boost0_timer, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(boost0_timer, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(boost0_timer, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE boost0_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(boost0_timer, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE boost0_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(boost0_timer, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE boost0_timer IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(boost0_timer, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE boost0_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(boost0_timer, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE boost0_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(boost0_timer, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE boost0_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(boost0_timer, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE boost0_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(boost0_timer, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE boost0_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(boost0_timer, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE boost0_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(boost0_timer, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(boost0_timer, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(boost0_timer, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(boost0_timer, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(boost0_timer, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(boost0_timer, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost0_timer' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost0_timer IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(boost0_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE boost0_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(boost0_timer, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(boost1_timer, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(boost1_timer, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE boost1_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(boost1_timer, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(boost1_timer, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(boost1_timer, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE boost1_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(boost1_timer, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE boost1_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(boost1_timer, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(boost1_timer, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE boost1_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(boost1_timer, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(boost1_timer, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(boost1_timer, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(boost1_timer, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(boost1_timer, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE boost1_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(boost1_timer, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE boost1_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(boost1_timer, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE boost1_timer IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(boost1_timer, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE boost1_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(boost1_timer, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE boost1_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(boost1_timer, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE boost1_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(boost1_timer, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE boost1_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(boost1_timer, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE boost1_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(boost1_timer, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE boost1_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(boost1_timer, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(boost1_timer, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(boost1_timer, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(boost1_timer, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(boost1_timer, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(boost1_timer, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost1_timer' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost1_timer IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(boost1_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE boost1_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(boost1_timer, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(boost2_timer, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(boost2_timer, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE boost2_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(boost2_timer, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(boost2_timer, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(boost2_timer, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE boost2_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(boost2_timer, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE boost2_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(boost2_timer, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(boost2_timer, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE boost2_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(boost2_timer, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(boost2_timer, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(boost2_timer, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(boost2_timer, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(boost2_timer, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE boost2_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(boost2_timer, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE boost2_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(boost2_timer, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE boost2_timer IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(boost2_timer, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE boost2_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(boost2_timer, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE boost2_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(boost2_timer, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE boost2_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(boost2_timer, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE boost2_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(boost2_timer, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE boost2_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(boost2_timer, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE boost2_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(boost2_timer, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(boost2_timer, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(boost2_timer, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(boost2_timer, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(boost2_timer, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(boost2_timer, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost2_timer' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost2_timer IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(boost2_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE boost2_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(boost2_timer, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(boost3_timer, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(boost3_timer, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE boost3_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(boost3_timer, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(boost3_timer, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(boost3_timer, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE boost3_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(boost3_timer, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE boost3_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(boost3_timer, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(boost3_timer, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE boost3_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(boost3_timer, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(boost3_timer, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(boost3_timer, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(boost3_timer, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(boost3_timer, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE boost3_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(boost3_timer, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE boost3_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(boost3_timer, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE boost3_timer IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(boost3_timer, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE boost3_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(boost3_timer, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE boost3_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(boost3_timer, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE boost3_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(boost3_timer, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE boost3_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(boost3_timer, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE boost3_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(boost3_timer, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE boost3_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(boost3_timer, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(boost3_timer, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(boost3_timer, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(boost3_timer, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(boost3_timer, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(boost3_timer, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost3_timer' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost3_timer IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(boost3_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE boost3_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(boost3_timer, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(boost4_timer, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(boost4_timer, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE boost4_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(boost4_timer, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(boost4_timer, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(boost4_timer, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE boost4_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(boost4_timer, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE boost4_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(boost4_timer, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(boost4_timer, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE boost4_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(boost4_timer, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(boost4_timer, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(boost4_timer, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(boost4_timer, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(boost4_timer, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE boost4_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(boost4_timer, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE boost4_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(boost4_timer, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE boost4_timer IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(boost4_timer, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE boost4_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(boost4_timer, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE boost4_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(boost4_timer, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE boost4_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(boost4_timer, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE boost4_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(boost4_timer, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE boost4_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(boost4_timer, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE boost4_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(boost4_timer, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(boost4_timer, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(boost4_timer, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(boost4_timer, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(boost4_timer, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(boost4_timer, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost4_timer' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost4_timer IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(boost4_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE boost4_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(boost4_timer, boost5_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_pos_x' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_x IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 AND var_pop(ball_pos_x) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_x IS NOT NULL) > 0 THEN corr(boost5_timer, ball_pos_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_pos_y' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_y IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 AND var_pop(ball_pos_y) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_y IS NOT NULL) > 0 THEN corr(boost5_timer, ball_pos_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_pos_z' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_z IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 AND var_pop(ball_pos_z) FILTER (WHERE boost5_timer IS NOT NULL AND ball_pos_z IS NOT NULL) > 0 THEN corr(boost5_timer, ball_pos_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_vel_x' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_x IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_x IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 AND var_pop(ball_vel_x) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_x IS NOT NULL) > 0 THEN corr(boost5_timer, ball_vel_x) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_vel_y' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_y IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 AND var_pop(ball_vel_y) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_y IS NOT NULL) > 0 THEN corr(boost5_timer, ball_vel_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_vel_z' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_z IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_z IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 AND var_pop(ball_vel_z) FILTER (WHERE boost5_timer IS NOT NULL AND ball_vel_z IS NOT NULL) > 0 THEN corr(boost5_timer, ball_vel_z) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'ball_speed' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_speed IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND ball_speed IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 AND var_pop(ball_speed) FILTER (WHERE boost5_timer IS NOT NULL AND ball_speed IS NOT NULL) > 0 THEN corr(boost5_timer, ball_speed) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'dist_to_goal_A' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 AND var_pop(dist_to_goal_A) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_A IS NOT NULL) > 0 THEN corr(boost5_timer, dist_to_goal_A) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'dist_to_goal_B' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 AND var_pop(dist_to_goal_B) FILTER (WHERE boost5_timer IS NOT NULL AND dist_to_goal_B IS NOT NULL) > 0 THEN corr(boost5_timer, dist_to_goal_B) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'team_A_avg_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 AND var_pop(team_A_avg_boost) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_boost IS NOT NULL) > 0 THEN corr(boost5_timer, team_A_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'team_B_avg_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 AND var_pop(team_B_avg_boost) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_boost IS NOT NULL) > 0 THEN corr(boost5_timer, team_B_avg_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'team_A_avg_y' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 AND var_pop(team_A_avg_y) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_avg_y IS NOT NULL) > 0 THEN corr(boost5_timer, team_A_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'team_B_avg_y' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 AND var_pop(team_B_avg_y) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_avg_y IS NOT NULL) > 0 THEN corr(boost5_timer, team_B_avg_y) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'team_A_min_dist' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 AND var_pop(team_A_min_dist) FILTER (WHERE boost5_timer IS NOT NULL AND team_A_min_dist IS NOT NULL) > 0 THEN corr(boost5_timer, team_A_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'team_B_min_dist' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 AND var_pop(team_B_min_dist) FILTER (WHERE boost5_timer IS NOT NULL AND team_B_min_dist IS NOT NULL) > 0 THEN corr(boost5_timer, team_B_min_dist) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'event_time' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND event_time IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND event_time IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND event_time IS NOT NULL) > 0 AND var_pop(event_time) FILTER (WHERE boost5_timer IS NOT NULL AND event_time IS NOT NULL) > 0 THEN corr(boost5_timer, event_time) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'p0_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p0_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p0_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 AND var_pop(p0_boost) FILTER (WHERE boost5_timer IS NOT NULL AND p0_boost IS NOT NULL) > 0 THEN corr(boost5_timer, p0_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'p1_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p1_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p1_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 AND var_pop(p1_boost) FILTER (WHERE boost5_timer IS NOT NULL AND p1_boost IS NOT NULL) > 0 THEN corr(boost5_timer, p1_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'p2_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p2_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p2_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 AND var_pop(p2_boost) FILTER (WHERE boost5_timer IS NOT NULL AND p2_boost IS NOT NULL) > 0 THEN corr(boost5_timer, p2_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'p3_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p3_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p3_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 AND var_pop(p3_boost) FILTER (WHERE boost5_timer IS NOT NULL AND p3_boost IS NOT NULL) > 0 THEN corr(boost5_timer, p3_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'p4_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p4_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p4_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 AND var_pop(p4_boost) FILTER (WHERE boost5_timer IS NOT NULL AND p4_boost IS NOT NULL) > 0 THEN corr(boost5_timer, p4_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'p5_boost' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p5_boost IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND p5_boost IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 AND var_pop(p5_boost) FILTER (WHERE boost5_timer IS NOT NULL AND p5_boost IS NOT NULL) > 0 THEN corr(boost5_timer, p5_boost) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'boost0_timer' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost0_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost0_timer IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 AND var_pop(boost0_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost0_timer IS NOT NULL) > 0 THEN corr(boost5_timer, boost0_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'boost1_timer' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost1_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost1_timer IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 AND var_pop(boost1_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost1_timer IS NOT NULL) > 0 THEN corr(boost5_timer, boost1_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'boost2_timer' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost2_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost2_timer IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 AND var_pop(boost2_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost2_timer IS NOT NULL) > 0 THEN corr(boost5_timer, boost2_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'boost3_timer' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost3_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost3_timer IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 AND var_pop(boost3_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost3_timer IS NOT NULL) > 0 THEN corr(boost5_timer, boost3_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'boost4_timer' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost4_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost4_timer IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 AND var_pop(boost4_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost4_timer IS NOT NULL) > 0 THEN corr(boost5_timer, boost4_timer) END AS correlation FROM featured
UNION ALL
SELECT 'boost5_timer' AS feature_a, 'boost5_timer' AS feature_b, count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost5_timer IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE boost5_timer IS NOT NULL AND boost5_timer IS NOT NULL) >= 2 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 AND var_pop(boost5_timer) FILTER (WHERE boost5_timer IS NOT NULL AND boost5_timer IS NOT NULL) > 0 THEN corr(boost5_timer, boost5_timer) END AS correlation FROM featured
