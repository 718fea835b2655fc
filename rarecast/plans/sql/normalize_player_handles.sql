-- normalize_player_handles: reference statement over the tables registered as views.
SELECT lower(nfc_normalize(regexp_replace(player_handle, '^\s+|\s+$', '', 'g'))) AS player_key, count(DISTINCT player_handle) AS spellings, count(DISTINCT match_id) AS matches,
  count(DISTINCT (match_id, slot)) AS slots FROM match_players GROUP BY 1
