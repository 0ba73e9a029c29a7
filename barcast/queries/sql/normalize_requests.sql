SELECT * EXCLUDE (received_at) FROM {parsed_requests}
