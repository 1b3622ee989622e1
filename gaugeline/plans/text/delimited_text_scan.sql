SELECT d, location, min_temp, max_temp, rainfall FROM scanned_lines
