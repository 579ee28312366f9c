-- Non-header lines with field count and kind.
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM export_lines)
SELECT file_name, line_no, CAST((length(regexp_replace(value, '"[^"]*"|[^,]', '', 'g')) + 1) AS INTEGER) AS width,
       CASE (length(regexp_replace(value, '"[^"]*"|[^,]', '', 'g')) + 1) WHEN 13 THEN 'app' WHEN 5 THEN 'review' ELSE 'reject' END AS kind
FROM lines WHERE value NOT IN ('App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver', 'App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity')
