-- table_shape: reference statement over the tables registered as views.
SELECT count(*) AS rows, count(DISTINCT frame_id) AS distinct_frames, (SELECT count(*) FROM (DESCRIBE game_frames))::INT AS columns FROM game_frames
