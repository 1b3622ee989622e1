WITH files AS (
    SELECT file_id, count(line_no) AS lines,
           count(*) FILTER (trim_blanks(line_text) = '') AS blank_lines,
           count(*) FILTER (status = 'missing') AS na_lines,
           count(*) FILTER (status = 'record') AS complete_lines,
           coalesce(arg_min(status, line_no) IN ('missing', 'record'), false) AS headerless,
           list(line_text ORDER BY line_no) AS content
    FROM input_files LEFT JOIN parsed_texts USING (file_id)
    GROUP BY file_id
)
SELECT file_id, lines, blank_lines, na_lines, complete_lines,
       lines - blank_lines - na_lines - complete_lines AS other_lines, headerless,
       CASE WHEN lines > 0 THEN nullif(min(file_id) OVER (PARTITION BY content), file_id) END AS copy_of
FROM files
