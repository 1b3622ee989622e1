SELECT *, count(*) OVER (PARTITION BY date, location) AS versions
FROM whole_writes
QUALIFY put_id = max(put_id) OVER (PARTITION BY date, location)
