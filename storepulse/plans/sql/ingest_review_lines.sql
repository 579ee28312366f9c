-- Review lines of the distinct files parsed into the 5 review columns.
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM export_lines),
parsed AS (SELECT file_name, line_no, regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM lines WHERE value NOT IN ('App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver', 'App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity') AND (length(regexp_replace(value, '"[^"]*"|[^,]', '', 'g')) + 1) = 5)
SELECT file_name, line_no,
       regexp_replace(CASE WHEN f[1] = '' THEN NULL WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app,
       CASE WHEN f[2] = '' THEN NULL WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END AS translated_review,
       CASE WHEN f[3] = '' THEN NULL WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END AS sentiment,
       CASE WHEN f[4] = '' THEN NULL WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END AS sentiment_polarity,
       CASE WHEN f[5] = '' THEN NULL WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END AS sentiment_subjectivity
FROM parsed
