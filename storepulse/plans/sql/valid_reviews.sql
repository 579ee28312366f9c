-- Reviews whose polarity is a number.
SELECT app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity, TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) AS polarity FROM app_reviews
WHERE TRY_CAST(regexp_replace(sentiment_polarity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(21,20)) IS NOT NULL
