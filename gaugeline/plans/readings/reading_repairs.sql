SELECT DISTINCT * EXCLUDE (received_at) FROM repaired_readings WHERE repairs IS NOT NULL
