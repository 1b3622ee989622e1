SELECT * FROM dated_readings
QUALIFY row_number() OVER (PARTITION BY location, day ORDER BY received_at DESC, reading_id DESC) = 1
