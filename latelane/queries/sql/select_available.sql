SELECT * EXCLUDE (line_id) FROM upcoming_shipments
