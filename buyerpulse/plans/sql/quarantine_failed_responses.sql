SELECT feed, request_seq, run_id, status, collected_at, body, reason FROM checked_responses WHERE reason IS NOT NULL
