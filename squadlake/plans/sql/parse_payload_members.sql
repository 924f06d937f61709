SELECT id AS request_id, * EXCLUDE (origin, id) FROM json_players WHERE origin = 'call'
