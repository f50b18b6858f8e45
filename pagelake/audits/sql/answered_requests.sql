SELECT * EXCLUDE (payload), fetched_at AS sent_at FROM api_responses
