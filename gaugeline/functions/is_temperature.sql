isfinite($1) AND $1 BETWEEN -90 AND 60
