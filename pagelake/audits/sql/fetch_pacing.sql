FROM {{request_pacing fetch_requests=answered_requests}}
