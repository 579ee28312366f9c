-- Rejected non-header lines per UTC landing day and reason.
WITH lines AS (SELECT file_name, line_no, value, min(arrived_at) AS arrived_at FROM export_lines GROUP BY ALL)
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS landing_day,
       CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank' ELSE 'width' END AS reason,
       count(*) AS rejected_lines
FROM lines
WHERE value NOT IN ('App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver', 'App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity')
  AND (length(regexp_replace(value, '"[^"]*"|[^,]', '', 'g')) + 1) NOT IN (13, 5)
GROUP BY ALL
