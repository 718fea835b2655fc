-- upsert_matches: reference statement over the tables registered as views.
SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) = 1
