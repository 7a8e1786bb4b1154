SELECT * EXCLUDE (start_s, is_closed)
FROM topic_matches
