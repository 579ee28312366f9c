-- Files whose UTC arrival date is at least 2 days after the export date in their path.
WITH files AS (
  SELECT file_name, min(arrived_at) AS arrived_at FROM export_lines GROUP BY file_name),
dated AS (
  SELECT file_name, TRY_CAST(regexp_extract(file_name, '^(?:.*/)?(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS export_date,
         arrived_at FROM files)
SELECT file_name, export_date, arrived_at,
       CAST(date_diff('day', export_date, CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER) AS days_late
FROM dated
WHERE date_diff('day', export_date, CAST(timezone('UTC', arrived_at) AS DATE)) >= 2
