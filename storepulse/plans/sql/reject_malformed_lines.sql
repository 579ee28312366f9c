-- Non-header lines whose field count is neither 13 nor 5, with the reason.
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM export_lines)
SELECT file_name, line_no, value,
       CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank' ELSE 'width' END AS reason
FROM lines WHERE value NOT IN ('App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver', 'App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity') AND (length(regexp_replace(value, '"[^"]*"|[^,]', '', 'g')) + 1) NOT IN (13, 5)
