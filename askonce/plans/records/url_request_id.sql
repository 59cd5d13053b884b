SELECT seq, request_id FROM keyed
