isfinite($1) AND $1 BETWEEN 0 AND 2000
