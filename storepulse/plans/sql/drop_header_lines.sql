-- Lines of the distinct files that are not header lines.
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, value FROM export_lines)
SELECT file_name, line_no, value FROM lines WHERE value NOT IN ('App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver', 'App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity')
