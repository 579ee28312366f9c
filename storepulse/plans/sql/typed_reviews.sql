-- Reviews with trimmed app, parsed polarity and validity.
SELECT regexp_replace(app, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity,
       TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) AS polarity, TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) IS NOT NULL AS is_valid
FROM app_reviews
