-- Files that landed more than once: most repeated line's count and distinct lines.
WITH per_line AS (SELECT file_name, line_no, count(*) AS copies FROM export_lines GROUP BY ALL)
SELECT file_name, max(copies) AS landings, count(*) AS lines
FROM per_line GROUP BY file_name HAVING max(copies) > 1
